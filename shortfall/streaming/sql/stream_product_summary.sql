-- Monthly totals of stocked products once all cuts have arrived.
WITH listed AS (
    SELECT * FROM cuts c
    WHERE ts IS NOT NULL AND order_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)
      AND EXISTS (SELECT 1 FROM stock s WHERE s.branch_id = c.branch_id AND s.product_id = c.product_id)
)
SELECT strftime(ts, '%Y-%m') AS report_month, branch_id, product_id,
       coalesce(sum(qty), 0)::DECIMAL(24,3) AS cut_qty,
       round(coalesce(sum(qty * unit_price), 0), 2)::DECIMAL(18,2) AS cut_value,
       count(DISTINCT order_id) AS order_count
FROM listed
GROUP BY ALL
