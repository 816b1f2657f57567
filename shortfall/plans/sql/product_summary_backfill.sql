-- Each day's product totals beside those of its month so far.
WITH listed AS (
    SELECT * FROM cuts c
    WHERE ts IS NOT NULL AND order_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)
      AND EXISTS (SELECT 1 FROM stock s WHERE s.branch_id = c.branch_id AND s.product_id = c.product_id)
),
totals AS (
    SELECT ts::DATE AS report_day, branch_id, product_id,
           coalesce(sum(qty), 0)::DECIMAL(24,3) AS cut_qty,
           round(coalesce(sum(qty * unit_price), 0), 2)::DECIMAL(18,2) AS cut_value,
           count(DISTINCT order_id) AS order_count
    FROM listed
    WHERE order_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT t.report_day, t.branch_id, t.product_id, t.cut_qty, t.order_count, t.cut_value,
       coalesce(sum(qty), 0)::DECIMAL(24,3) AS month_qty, count(DISTINCT order_id) AS month_orders,
       round(coalesce(sum(qty * unit_price), 0), 2)::DECIMAL(18,2) AS month_value
FROM totals t
JOIN listed c ON c.branch_id = t.branch_id AND c.product_id = t.product_id
             AND date_trunc('month', c.ts) = date_trunc('month', t.report_day) AND c.ts::DATE <= t.report_day
GROUP BY ALL
