-- The finished days once all rows have arrived.
WITH movements AS (
    SELECT * FROM (
        SELECT branch_id, ts, loaded_at, qty * unit_price AS cut, NULL AS amount FROM cuts
        UNION ALL
        SELECT branch_id, ts, loaded_at, NULL, amount FROM invoice_lines
    ) WHERE ts IS NOT NULL AND branch_id IS NOT NULL
),
counted AS (
    SELECT * FROM movements WHERE NOT loaded_at >= ts::DATE + INTERVAL 32 HOURS
),
branches AS (
    SELECT ts::DATE AS report_day, branch_id,
           round(coalesce(sum(cut), 0), 2)::DECIMAL(18,2) AS cut_value,
           round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue
    FROM counted
    WHERE ts::DATE + INTERVAL 32 HOURS <= (SELECT max(ts) FROM counted)
    GROUP BY ALL
)
SELECT *, 100 * cut_value::DOUBLE / nullif(revenue, 0)::DOUBLE AS rate_pct FROM branches
