-- Daily branch figures with TOTAL.
WITH movements AS (
    SELECT * FROM (
        SELECT branch_id, ts, qty * unit_price AS cut, NULL AS amount FROM cuts
        UNION ALL
        SELECT branch_id, ts, NULL, amount FROM invoice_lines
    ) WHERE ts IS NOT NULL AND branch_id IS NOT NULL
),
branches AS (
    SELECT ts::DATE AS report_day, branch_id,
           round(coalesce(sum(cut), 0), 2)::DECIMAL(18,2) AS cut_value,
           round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue
    FROM movements
    GROUP BY ALL
),
figures AS (
    SELECT report_day, branch_id, false AS is_total, cut_value, revenue FROM branches
    UNION ALL
    SELECT report_day, 'TOTAL', true, sum(cut_value)::DECIMAL(18,2), sum(revenue)::DECIMAL(18,2)
    FROM branches GROUP BY report_day
)
SELECT * FROM figures
