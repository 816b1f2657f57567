-- Bursts found directly among the cuts.
WITH gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY product_id ORDER BY ts) + INTERVAL 6 HOURS AS opens
    FROM cuts WHERE ts IS NOT NULL AND product_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY product_id ORDER BY ts) AS burst FROM gaps
)
SELECT product_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS cut_rows,
       count(DISTINCT branch_id) AS branch_count,
       round(coalesce(sum(qty * unit_price), 0), 2)::DECIMAL(18,2) AS cut_value
FROM numbered
GROUP BY product_id, burst
HAVING count(*) >= 5
