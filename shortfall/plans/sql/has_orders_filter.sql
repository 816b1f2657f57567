-- The stock rows of the summary.
WITH totals AS (
    SELECT branch_id, product_id,
           coalesce(sum(qty), 0)::DECIMAL(24,3) AS cut_qty,
           round(coalesce(sum(qty * unit_price), 0), 2)::DECIMAL(18,2) AS cut_value,
           count(DISTINCT order_id) AS order_count
    FROM cuts
    WHERE order_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT branch_id, product_id, order_count
FROM stock JOIN products USING (product_id) JOIN totals USING (branch_id, product_id)
