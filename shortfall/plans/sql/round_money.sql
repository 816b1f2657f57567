-- Each cut's value in cents.
SELECT branch_id, product_id, order_id, ts, round(qty * unit_price, 2)::DECIMAL(18,2) AS cut_value FROM cuts
