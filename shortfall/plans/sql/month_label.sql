-- The name of each run's month.
WITH run_dates AS (
    SELECT DISTINCT ts::DATE + 1 AS run_date FROM cuts WHERE ts IS NOT NULL
)
SELECT run_date,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
        'Novembro', 'Dezembro'][month(run_date - 1)] || '/' || year(run_date - 1) AS month_label
FROM run_dates
