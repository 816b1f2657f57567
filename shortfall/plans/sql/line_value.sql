-- Each cut's unrounded value.
SELECT branch_id, product_id, order_id, ts, (qty * unit_price)::DECIMAL(29,9) AS line_value FROM cuts
