-- All late rows of both facts.
WITH facts AS (
    SELECT 'cuts' AS table_name, branch_id, order_id, product_id, ts, loaded_at,
           round(qty * unit_price, 2)::DECIMAL(18,2) AS row_value
    FROM cuts
    UNION ALL
    SELECT 'invoice_lines', branch_id, order_id, product_id, ts, loaded_at, round(amount, 2)::DECIMAL(18,2)
    FROM invoice_lines
)
SELECT *, (epoch_us(loaded_at) - epoch_us(ts::DATE + INTERVAL 32 HOURS)) // 1000000 AS late_seconds
FROM facts
WHERE loaded_at >= ts::DATE + INTERVAL 32 HOURS
