-- Missing quantities and prices as 0.
SELECT branch_id, product_id, order_id, ts, coalesce(qty, 0) AS qty, coalesce(unit_price, 0) AS unit_price FROM cuts
