-- Branch and TOTAL figures of every requested period.
WITH movements AS (
    SELECT * FROM (
        SELECT branch_id, ts, qty * unit_price AS cut, NULL AS amount FROM cuts
        UNION ALL
        SELECT branch_id, ts, NULL, amount FROM invoice_lines
    ) WHERE ts IS NOT NULL AND branch_id IS NOT NULL
),
branches AS (
    SELECT period_id, branch_id,
           round(coalesce(sum(cut), 0), 2)::DECIMAL(18,2) AS cut_value,
           round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue
    FROM report_periods JOIN movements ON date_trunc('second', ts) BETWEEN start_ts AND end_ts
    GROUP BY ALL
),
figures AS (
    SELECT period_id, branch_id, false AS is_total, cut_value, revenue FROM branches
    UNION ALL
    SELECT period_id, 'TOTAL', true, sum(cut_value)::DECIMAL(18,2), sum(revenue)::DECIMAL(18,2)
    FROM report_periods LEFT JOIN branches USING (period_id) GROUP BY period_id
)
SELECT *, 100 * cut_value::DOUBLE / nullif(revenue, 0)::DOUBLE AS rate_pct FROM figures
