-- Orders by branch and product.
SELECT branch_id, product_id, count(DISTINCT order_id) AS order_count
FROM cuts
WHERE ts IS NOT NULL AND order_id IS NOT NULL
GROUP BY ALL
