-- Episodes found directly among the cuts.
WITH gaps AS (
    SELECT *, ts::DATE - lag(ts::DATE) OVER (PARTITION BY branch_id, product_id ORDER BY ts) AS gap
    FROM cuts WHERE ts IS NOT NULL AND branch_id IS NOT NULL AND product_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY branch_id, product_id ORDER BY ts) AS episode FROM gaps
)
SELECT branch_id, product_id, min(ts)::DATE AS first_day, max(ts)::DATE AS last_day,
       count(DISTINCT ts::DATE)::INT AS cut_days, count(DISTINCT order_id) AS order_count,
       coalesce(sum(qty), 0)::DECIMAL(24,3) AS cut_qty,
       round(coalesce(sum(qty * unit_price), 0), 2)::DECIMAL(18,2) AS cut_value
FROM numbered
GROUP BY branch_id, product_id, episode
