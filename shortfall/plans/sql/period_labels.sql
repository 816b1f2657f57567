-- The heading of each run's month figures.
WITH run_dates AS (
    SELECT DISTINCT ts::DATE + 1 AS run_date FROM cuts WHERE ts IS NOT NULL
)
SELECT run_date, day(run_date) = 1 AS is_closing,
       if(is_closing, 'Fechamento - ', 'Mês Atual - ') ||
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
        'Novembro', 'Dezembro'][month(run_date - 1)] || '/' || year(run_date - 1) AS period_label
FROM run_dates
