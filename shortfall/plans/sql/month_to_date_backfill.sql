-- Each branch's month figures as of every run date.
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
    SELECT run_date, branch_id, day(run_date) = 1 AS is_closing,
           round(coalesce(sum(cut), 0), 2)::DECIMAL(18,2) AS cut_value,
           round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue
    FROM run_dates JOIN movements
      ON ts::DATE BETWEEN date_trunc('month', run_date - 1)::DATE AND if(day(run_date) = 1, run_date - 1, run_date)
    GROUP BY ALL
)
SELECT *, 100 * cut_value::DOUBLE / nullif(revenue, 0)::DOUBLE AS rate_pct,
       CASE WHEN revenue = 0 THEN 'undefined'
            ELSE ['below', 'on_target', 'above'][2 + sign(cut_value - 0.0003 * revenue) * sign(revenue)] END AS status
FROM branches
