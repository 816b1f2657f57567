-- The branches of the summary.
WITH listed AS (
    SELECT * FROM cuts c
    WHERE ts IS NOT NULL AND order_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)
      AND EXISTS (SELECT 1 FROM stock s WHERE s.branch_id = c.branch_id AND s.product_id = c.product_id)
)
SELECT DISTINCT branch_id FROM listed
