-- Groups of identical cuts.
SELECT branch_id, product_id, order_id, ts, qty, unit_price, count(*) AS copies,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       round(sum(qty * unit_price) - qty * unit_price, 2)::DECIMAL(18,2) AS extra_value
FROM cuts
GROUP BY branch_id, product_id, order_id, ts, qty, unit_price
HAVING count(*) > 1
