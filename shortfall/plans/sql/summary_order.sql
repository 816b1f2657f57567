-- The whole history's product summary with its positions.
WITH totals AS (
    SELECT branch_id, product_id,
           coalesce(sum(qty), 0)::DECIMAL(24,3) AS cut_qty,
           round(coalesce(sum(qty * unit_price), 0), 2)::DECIMAL(18,2) AS cut_value,
           count(DISTINCT order_id) AS order_count
    FROM cuts
    WHERE order_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT rank() OVER (ORDER BY cut_value DESC, description NULLS LAST) AS sort_rank,
       branch_id, product_id, description, cut_value
FROM totals JOIN stock USING (branch_id, product_id) JOIN products USING (product_id)
ORDER BY sort_rank
