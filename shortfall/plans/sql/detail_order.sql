-- The whole history's order detail with its positions.
SELECT rank() OVER (ORDER BY ts DESC, branch_id, qty * unit_price DESC NULLS FIRST, description NULLS LAST) AS sort_rank,
       ts, branch_id, order_id, product_id, description, round(qty * unit_price, 2)::DECIMAL(18,2) AS cut_value
FROM cuts JOIN stock USING (branch_id, product_id) JOIN products USING (product_id)
WHERE ts IS NOT NULL AND order_id IS NOT NULL
ORDER BY sort_rank
