-- The rows and value of the facts by day and arrival, and the rows of every other report table.
WITH facts AS (
    SELECT 'cuts' AS table_name, ts, loaded_at, qty * unit_price AS value FROM cuts
    UNION ALL
    SELECT 'invoice_lines', ts, loaded_at, amount FROM invoice_lines
)
SELECT table_name, ts::DATE AS report_day, loaded_at,
       count(*) AS row_count, round(coalesce(sum(value), 0), 2)::DECIMAL(18,2) AS total_value
FROM facts
GROUP BY ALL
UNION ALL SELECT 'products', NULL, NULL, count(*), NULL FROM products
UNION ALL SELECT 'stock', NULL, NULL, count(*), NULL FROM stock
UNION ALL SELECT 'availability', NULL, NULL, count(*), NULL FROM availability
UNION ALL SELECT 'order_headers', NULL, NULL, count(*), NULL FROM order_headers
UNION ALL SELECT 'supervisors', NULL, NULL, count(*), NULL FROM supervisors
UNION ALL SELECT 'reps', NULL, NULL, count(*), NULL FROM reps
UNION ALL SELECT 'branch_labels', NULL, NULL, count(*), NULL FROM branch_labels
