-- The cuts of the detail.
SELECT branch_id, product_id, order_id, ts, description
FROM cuts JOIN stock USING (branch_id, product_id) JOIN products USING (product_id)
WHERE ts IS NOT NULL AND order_id IS NOT NULL
