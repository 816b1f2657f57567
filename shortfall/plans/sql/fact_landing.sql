-- Rows and value of both facts by landing outcome and day.
WITH facts AS (
    SELECT 'cuts' AS table_name, branch_id, ts, (qty * unit_price)::DECIMAL(38,9) AS amount FROM cuts
    UNION ALL
    SELECT 'invoice_lines', branch_id, ts, amount FROM invoice_lines
)
SELECT table_name,
       CASE WHEN ts IS NULL THEN 'no_ts' WHEN branch_id IS NULL THEN 'no_branch' ELSE 'landed' END AS outcome,
       ts::DATE AS report_day, count(*) AS row_count, round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS total_value
FROM facts
GROUP BY ALL
