-- The labels and titles of every run date that follows a day with cuts.
WITH run_dates AS (
    SELECT DISTINCT ts::DATE + 1 AS run_date FROM cuts WHERE ts IS NOT NULL
),
labelled AS (
    SELECT run_date, day(run_date) = 1 AS is_closing,
           ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
            'Novembro', 'Dezembro'][month(run_date - 1)] || '/' || year(run_date - 1) AS month_label,
           if(is_closing, 'Fechamento - ', 'Mês Atual - ') || month_label AS period_label
    FROM run_dates
)
SELECT *,
       'Cut Report' || if(is_closing, ' · ' || period_label, strftime(run_date, ' - %d/%m/%Y 08:00')) AS run_title,
       'Cut Report' || if(is_closing, ' Fechamento ' || replace(month_label, '/', ' '), '')
           || strftime(run_date, ' %d%m%Y') AS export_name,
       'Sintético (Ontem ' || strftime(run_date - 1, '%d/%m/%Y') || ')' AS day_summary_title,
       'Sintético ' || period_label AS month_summary_title,
       'Analítico Corte ' || period_label AS detail_title
FROM labelled
