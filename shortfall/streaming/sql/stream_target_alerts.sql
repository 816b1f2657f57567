-- The alerts that stand once all rows have arrived.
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
branches AS (
    SELECT branch_id, report_day,
           round(coalesce(sum(cut), 0), 2)::DECIMAL(18,2) AS cut_value,
           round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue
    FROM (SELECT branch_id, day AS report_day FROM exact_days) JOIN exact_days USING (branch_id)
    WHERE day BETWEEN date_trunc('month', report_day) AND report_day
    GROUP BY ALL
),
classified AS (
    SELECT *, revenue > 0 AND cut_value > 0.0003 * revenue AS above FROM branches
)
SELECT branch_id, report_day, if(above, 'raised', 'cleared') AS alert, cut_value, revenue
FROM classified
QUALIFY above != lag(above, 1, false) OVER (PARTITION BY branch_id, date_trunc('month', report_day) ORDER BY report_day)
