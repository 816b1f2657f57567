-- Monthly cut value, revenue and target.
WITH movements AS (
    SELECT * FROM (
        SELECT branch_id, ts, qty * unit_price AS cut, NULL AS amount FROM cuts
        UNION ALL
        SELECT branch_id, ts, NULL, amount FROM invoice_lines
    ) WHERE ts IS NOT NULL AND branch_id IS NOT NULL
),
branches AS (
    SELECT strftime(ts, '%Y-%m') AS report_month, branch_id,
           round(coalesce(sum(cut), 0), 2)::DECIMAL(18,2) AS cut_value,
           round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue
    FROM movements
    GROUP BY ALL
)
SELECT *, 0.03::DECIMAL(12,6) AS target_pct FROM branches
