-- Runs of trading days above the target.
WITH movements AS (
    SELECT * FROM (
        SELECT branch_id, ts, qty * unit_price AS cut, NULL AS amount FROM cuts
        UNION ALL
        SELECT branch_id, ts, NULL, amount FROM invoice_lines
    ) WHERE ts IS NOT NULL AND branch_id IS NOT NULL
),
branches AS (
    SELECT branch_id, ts::DATE AS report_day,
           round(coalesce(sum(cut), 0), 2)::DECIMAL(18,2) AS cut_value,
           round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue
    FROM movements
    GROUP BY ALL
),
trading AS (
    SELECT *, cut_value > 0.0003 * revenue AS above, max(report_day) OVER (PARTITION BY branch_id) AS latest_day,
           row_number() OVER (PARTITION BY branch_id ORDER BY report_day) AS day_number
    FROM branches WHERE revenue > 0
),
islands AS (
    SELECT *, day_number - row_number() OVER (PARTITION BY branch_id ORDER BY report_day) AS island
    FROM trading WHERE above
)
SELECT branch_id, min(report_day) AS first_day, max(report_day) AS last_day, count(*)::INT AS day_count,
       sum(cut_value)::DECIMAL(18,2) AS cut_value, sum(revenue)::DECIMAL(18,2) AS revenue,
       max(report_day) = max(latest_day) AS is_open
FROM islands
GROUP BY branch_id, island
