-- Each branch's rate over the last 7 and 28 days.
WITH movements AS (
    SELECT * FROM (
        SELECT branch_id, ts, qty * unit_price AS cut, NULL AS amount FROM cuts
        UNION ALL
        SELECT branch_id, ts, NULL, amount FROM invoice_lines
    ) WHERE ts IS NOT NULL AND branch_id IS NOT NULL
),
exact_days AS (
    SELECT branch_id, ts::DATE AS day, sum(cut) AS cut, sum(amount) AS amount FROM movements GROUP BY ALL
),
spans AS (
    SELECT branch_id, day AS report_day, unnest([7, 28]) AS span_days FROM exact_days
),
branches AS (
    SELECT branch_id, report_day, span_days,
           round(coalesce(sum(cut), 0), 2)::DECIMAL(18,2) AS cut_value,
           round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue
    FROM spans JOIN exact_days USING (branch_id)
    WHERE day > report_day - span_days AND day <= report_day
    GROUP BY ALL
)
SELECT *, 100 * cut_value::DOUBLE / nullif(revenue, 0)::DOUBLE AS rate_pct,
       CASE WHEN revenue = 0 THEN 'undefined'
            ELSE ['below', 'on_target', 'above'][2 + sign(cut_value - 0.0003 * revenue) * sign(revenue)] END AS status
FROM branches
