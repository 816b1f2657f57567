-- The exported rows of the closing of February 2024.
WITH periods(dataset_title, first_day, last_day) AS (
    VALUES ('Sintético (Ontem 29/02/2024)', DATE '2024-02-29', DATE '2024-02-29'),
           ('Sintético Fechamento - Fevereiro/2024', DATE '2024-02-01', DATE '2024-02-29')
),
totals AS (
    SELECT dataset_title, branch_id, product_id,
           coalesce(sum(qty), 0)::DECIMAL(24,3) AS cut_qty,
           round(coalesce(sum(qty * unit_price), 0), 2)::DECIMAL(18,2) AS cut_value,
           count(DISTINCT order_id) AS order_count
    FROM cuts JOIN periods ON ts::DATE BETWEEN first_day AND last_day
    WHERE order_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT dataset_title, branch_id, product_id, description, cut_qty, cut_value
FROM totals JOIN stock USING (branch_id, product_id) JOIN products USING (product_id)
UNION ALL
SELECT 'Analítico Corte Fechamento - Fevereiro/2024', branch_id, product_id, description, qty,
       round(qty * unit_price, 2)::DECIMAL(18,2)
FROM cuts JOIN stock USING (branch_id, product_id) JOIN products USING (product_id)
WHERE order_id IS NOT NULL AND strftime(ts, '%Y-%m') = '2024-02'
