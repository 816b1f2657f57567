-- Each branch's daily figures as text.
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
)
SELECT report_day, branch_id,
       'R$ ' || if(cut_value < 0, '-', '') || replace(format('{:,}', trunc(abs(cut_value))::BIGINT), ',', '.')
           || ',' || right(cut_value::VARCHAR, 2) AS cut_text,
       'R$ ' || if(revenue < 0, '-', '') || replace(format('{:,}', trunc(abs(revenue))::BIGINT), ',', '.')
           || ',' || right(revenue::VARCHAR, 2) AS revenue_text
FROM branches
