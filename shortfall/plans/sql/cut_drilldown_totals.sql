-- The plain cube over the cuts.
WITH lines AS (
    SELECT *, strftime(ts, '%Y-%m') AS report_month
    FROM cuts LEFT JOIN order_headers USING (order_id, branch_id)
    WHERE ts IS NOT NULL AND branch_id IS NOT NULL AND order_id IS NOT NULL
)
SELECT grouping(report_month, branch_id, supervisor_id, order_status)::INT AS level_code,
       report_month, branch_id, supervisor_id, order_status,
       count(*) AS cut_rows, count(DISTINCT order_id) AS order_count, count(DISTINCT product_id) AS product_count,
       round(coalesce(sum(qty * unit_price), 0), 2)::DECIMAL(18,2) AS cut_value
FROM lines
GROUP BY CUBE (report_month, branch_id, supervisor_id, order_status)
HAVING count(*) > 0
