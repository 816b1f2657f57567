-- The plan for every run date.
WITH run_dates AS (
    SELECT unnest(generate_series(DATE '2023-11-01', DATE '2024-04-07', INTERVAL 1 DAY))::DATE AS run_date
),
branches AS (
    SELECT ts::DATE AS report_day, branch_id, round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue
    FROM invoice_lines
    WHERE ts IS NOT NULL AND branch_id IS NOT NULL
    GROUP BY ALL
),
gated AS (
    SELECT run_date, round(coalesce(sum(revenue), 0), 2)::DECIMAL(18,2) AS day_revenue
    FROM run_dates LEFT JOIN branches ON report_day = run_date - 1
    GROUP BY run_date
)
SELECT run_date, run_date + INTERVAL 8 HOURS AS due_at, run_date - 1 AS report_day,
       day_revenue, day_revenue > 0 AS had_revenue,
       CASE WHEN day(run_date) = 1 THEN 'closing' WHEN day_revenue > 0 THEN 'daily' ELSE 'skip' END AS run_action,
       date_trunc('month', run_date - 1)::DATE AS month_first_day,
       if(day(run_date) = 1, run_date - 1, run_date) AS month_last_day,
       if(day(run_date) = 1, strftime(run_date - 1, '%Y-%m'), NULL) AS closing_key
FROM gated
