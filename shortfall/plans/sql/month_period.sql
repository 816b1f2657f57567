-- The month period of each run.
WITH run_dates AS (
    SELECT DISTINCT ts::DATE + 1 AS run_date FROM cuts WHERE ts IS NOT NULL
)
SELECT run_date, date_trunc('month', run_date - 1)::DATE AS first_day,
       if(day(run_date) = 1, run_date - 1, run_date) AS last_day, day(run_date) = 1 AS is_closing
FROM run_dates
