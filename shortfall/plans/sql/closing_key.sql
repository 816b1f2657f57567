-- The month that each run closes.
WITH run_dates AS (
    SELECT DISTINCT ts::DATE + 1 AS run_date FROM cuts WHERE ts IS NOT NULL
)
SELECT run_date, if(day(run_date) = 1, strftime(run_date - 1, '%Y-%m'), NULL) AS closing_key FROM run_dates
