-- What the monitor would do on the dates that the ledger lacks.
WITH run_dates AS (
    SELECT unnest(generate_series(DATE '2023-11-02', DATE '2024-04-05', INTERVAL 1 DAY))::DATE AS run_date
),
branches AS (
    SELECT ts::DATE AS report_day, branch_id, round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue
    FROM invoice_lines
    WHERE ts IS NOT NULL AND branch_id IS NOT NULL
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
)
SELECT * FROM decided
