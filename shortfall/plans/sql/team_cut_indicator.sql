-- Monthly figures by rep, by supervisor and in total.
WITH movements AS (
    SELECT * FROM (
        SELECT branch_id, ts, order_id, qty * unit_price AS cut, NULL AS amount FROM cuts
        UNION ALL
        SELECT branch_id, ts, order_id, NULL, amount FROM invoice_lines
    ) WHERE ts IS NOT NULL AND branch_id IS NOT NULL
),
by_rep AS (
    SELECT strftime(ts, '%Y-%m') AS report_month, supervisor_id, rep_id,
           round(coalesce(sum(cut), 0), 2)::DECIMAL(18,2) AS cut_value,
           round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue
    FROM movements LEFT JOIN order_headers USING (order_id, branch_id)
    GROUP BY ALL
),
levels AS (
    SELECT report_month, 'rep' AS team_level, supervisor_id, rep_id, cut_value, revenue FROM by_rep
    UNION ALL
    SELECT report_month, 'supervisor', supervisor_id, NULL, sum(cut_value)::DECIMAL(18,2), sum(revenue)::DECIMAL(18,2)
    FROM by_rep GROUP BY report_month, supervisor_id
    UNION ALL
    SELECT report_month, 'total', NULL, NULL, sum(cut_value)::DECIMAL(18,2), sum(revenue)::DECIMAL(18,2)
    FROM by_rep GROUP BY report_month
)
SELECT *, 100 * cut_value::DOUBLE / nullif(revenue, 0)::DOUBLE AS rate_pct FROM levels
