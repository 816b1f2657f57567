-- A finding for every date in the ledger's range.
WITH run_dates AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date FROM run_ledger
),
branches AS (
    SELECT ts::DATE + 1 AS run_date, branch_id, round(sum(amount), 2) AS final,
           round(sum(amount) FILTER (NOT loaded_at >= ts::DATE + INTERVAL 32 HOURS), 2) AS known
    FROM invoice_lines WHERE branch_id IS NOT NULL GROUP BY ALL
),
days AS (
    SELECT run_date, round(coalesce(sum(known), 0), 2)::DECIMAL(18,2) AS known_revenue,
           round(coalesce(sum(final), 0), 2)::DECIMAL(18,2) AS final_revenue
    FROM run_dates LEFT JOIN branches USING (run_date) GROUP BY run_date
)
SELECT *,
       CASE WHEN NOT EXISTS (
                SELECT 1 FROM run_ledger l
                WHERE l.run_date = d.run_date
                   OR day(d.run_date) = 1 AND l.closing_key = strftime(d.run_date - 1, '%Y-%m')
            ) THEN 'missed'
            WHEN day(run_date) = 1 OR (known_revenue > 0) = (final_revenue > 0) THEN 'ok'
            WHEN final_revenue > 0 THEN 'wrongly_skipped'
            ELSE 'wrongly_reported' END AS finding
FROM days d
