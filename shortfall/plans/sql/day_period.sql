-- The day of each run.
WITH run_dates AS (
    SELECT DISTINCT ts::DATE + 1 AS run_date FROM cuts WHERE ts IS NOT NULL
)
SELECT run_date, run_date - 1 AS report_day FROM run_dates
