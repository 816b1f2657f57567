-- The five sections of every run date's report.
WITH runs AS (
    SELECT range::DATE AS run_date, unnest([0, 1]) AS is_month
    FROM range(DATE '2023-11-01', DATE '2024-04-08', INTERVAL 1 DAY)
),
periods AS (
    SELECT *, if(is_month = 1, date_trunc('month', run_date - 1)::DATE, run_date - 1) AS since,
           if(is_month = 1, least(last_day(run_date - 1), run_date), run_date - 1) AS until,
           ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
            'Novembro', 'Dezembro'][month(run_date - 1)] || '/' || year(run_date - 1) AS label
    FROM runs
),
active AS (
    SELECT ts::DATE AS day, branch_id FROM cuts UNION SELECT ts::DATE, branch_id FROM invoice_lines
),
listed AS (
    SELECT DISTINCT ts::DATE AS day, branch_id, product_id, description IS NOT NULL AS described
    FROM cuts JOIN products USING (product_id) JOIN stock USING (branch_id, product_id)
    WHERE order_id IS NOT NULL
),
lists AS (
    SELECT run_date, is_month, label, branch_id, least(count(DISTINCT product_id) FILTER (described), 5) AS lines
    FROM periods LEFT JOIN listed ON day BETWEEN since AND until
    GROUP BY ALL
)
SELECT run_date, 1 AS section_no, 'Indicadores de Corte (Meta fixa 0,03%)' AS heading, 0::BIGINT AS line_count,
       NULL::VARCHAR AS notice
FROM runs WHERE is_month = 0
UNION ALL
SELECT run_date, 2 + is_month,
       if(is_month = 0, 'Ontem', if(day(run_date) = 1, 'Fechamento - ', 'Mês Atual - ') || label),
       1 + count(DISTINCT branch_id), NULL
FROM periods LEFT JOIN active ON day BETWEEN since AND until
GROUP BY run_date, is_month, label
UNION ALL
SELECT run_date, 4 + is_month, 'Top 5 por Filial - ' || if(is_month = 0, 'Ontem', label), sum(lines)::BIGINT,
       if(count(branch_id) = 0, 'Sem dados.', NULL)
FROM lists
GROUP BY run_date, is_month, label
