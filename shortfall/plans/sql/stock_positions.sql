-- Every stock row of a known product with its cuts of March 2024.
WITH totals AS (
    SELECT branch_id, product_id,
           coalesce(sum(qty), 0)::DECIMAL(24,3) AS cut_qty,
           round(coalesce(sum(qty * unit_price), 0), 2)::DECIMAL(18,2) AS cut_value,
           count(DISTINCT order_id) AS order_count
    FROM cuts
    WHERE order_id IS NOT NULL AND ts::DATE BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
    GROUP BY ALL
),
available AS (
    SELECT branch_id, product_id, available_qty FROM availability WHERE stock_mode = 'V'
)
SELECT branch_id, product_id, description, coalesce(cut_qty, 0) AS cut_qty, coalesce(cut_value, 0) AS cut_value,
       coalesce(order_count, 0) AS order_count, available_qty, on_hand_qty, blocked_qty, indemnity_qty
FROM stock
JOIN products USING (product_id)
LEFT JOIN totals USING (branch_id, product_id)
LEFT JOIN available USING (branch_id, product_id)
