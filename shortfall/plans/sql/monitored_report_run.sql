-- The monitor's decisions and reported totals for the dates that the ledger lacks.
WITH run_dates AS (
    SELECT unnest(generate_series(DATE '2023-11-02', DATE '2024-04-05', INTERVAL 1 DAY))::DATE AS run_date
),
movements AS (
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
pending AS (
    SELECT run_date, if(day(run_date) = 1, strftime(run_date - 1, '%Y-%m'), NULL) AS closing_key
    FROM run_dates ANTI JOIN run_ledger USING (run_date)
),
decided AS (
    SELECT run_date,
           CASE WHEN closing_key IN (SELECT closing_key FROM run_ledger) THEN 'already_closed'
                WHEN closing_key IS NOT NULL THEN 'closing'
                WHEN (SELECT sum(revenue) FROM branches WHERE report_day = run_date - 1) > 0 THEN 'daily'
                ELSE 'skip' END AS run_action,
           closing_key
    FROM pending
),
months AS (
    SELECT run_date AS month_run, branch_id,
           round(coalesce(sum(cut), 0), 2)::DECIMAL(18,2) AS cut_value,
           round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue
    FROM decided JOIN movements
      ON ts::DATE BETWEEN date_trunc('month', run_date - 1)::DATE AND if(day(run_date) = 1, run_date - 1, run_date)
    GROUP BY ALL
)
SELECT run_date, run_action, closing_key,
       if(reports, (SELECT coalesce(sum(cut_value), 0) FROM branches WHERE report_day = run_date - 1), NULL)
           ::DECIMAL(18,2) AS day_cut_value,
       if(reports, (SELECT coalesce(sum(revenue), 0) FROM branches WHERE report_day = run_date - 1), NULL)
           ::DECIMAL(18,2) AS day_revenue,
       if(reports, (SELECT coalesce(sum(cut_value), 0) FROM months WHERE month_run = run_date), NULL)
           ::DECIMAL(18,2) AS month_cut_value,
       if(reports, (SELECT coalesce(sum(revenue), 0) FROM months WHERE month_run = run_date), NULL)
           ::DECIMAL(18,2) AS month_revenue
FROM (SELECT *, run_action IN ('closing', 'daily') AS reports FROM decided)
