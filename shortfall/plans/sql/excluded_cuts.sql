-- The cuts that summary and detail leave out.
WITH classified AS (
    SELECT branch_id, product_id, order_id, ts, round(qty * unit_price, 2)::DECIMAL(18,2) AS cut_value,
           CASE WHEN ts IS NULL THEN 'no_ts'
                WHEN branch_id IS NULL THEN 'no_branch'
                WHEN order_id IS NULL THEN 'no_order'
                WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id) THEN 'unknown_product'
                WHEN NOT EXISTS (SELECT 1 FROM stock s WHERE s.branch_id = c.branch_id AND s.product_id = c.product_id)
                THEN 'no_stock' END AS reason,
           ts IS NOT NULL AND branch_id IS NOT NULL AS in_indicator
    FROM cuts c
)
SELECT * FROM classified WHERE reason IS NOT NULL
