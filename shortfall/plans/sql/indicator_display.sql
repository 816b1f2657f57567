-- The printed indicators of the run of 2024-03-20.
WITH periods(block_title, first_day, last_day) AS (
    VALUES ('Ontem', DATE '2024-03-19', DATE '2024-03-19'),
           ('Mês Atual - Março/2024', DATE '2024-03-01', DATE '2024-03-20')
),
movements AS (
    SELECT * FROM (
        SELECT branch_id, ts, qty * unit_price AS cut, NULL AS amount FROM cuts
        UNION ALL
        SELECT branch_id, ts, NULL, amount FROM invoice_lines
    ) WHERE ts IS NOT NULL AND branch_id IS NOT NULL
),
branches AS (
    SELECT block_title, branch_id,
           round(coalesce(sum(cut), 0), 2)::DECIMAL(18,2) AS cut_value,
           round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue
    FROM movements JOIN periods ON ts::DATE BETWEEN first_day AND last_day
    GROUP BY ALL
),
figures AS (
    SELECT block_title, branch_id, false AS is_total, cut_value, revenue FROM branches
    UNION ALL
    SELECT block_title, 'TOTAL', true, coalesce(sum(cut_value), 0), coalesce(sum(revenue), 0)
    FROM periods LEFT JOIN branches USING (block_title) GROUP BY block_title
),
cents AS (
    SELECT *, (cut_value * 100)::HUGEINT * sign(revenue) AS c, nullif(abs(revenue * 100)::HUGEINT, 0) AS r FROM figures
),
hundredths AS (
    SELECT *,
           sign(c) * ((20000 * abs(c) + r) // (2 * r)) AS rate,
           sign(10000 * c - 3 * r) * ((2 * abs(10000 * c - 3 * r) + r) // (2 * r)) AS gap
    FROM cents
),
classified AS (
    SELECT *, CASE WHEN is_total THEN sign(rate - 3) ELSE sign(10000 * c - 3 * r) END AS side FROM hundredths
),
texts AS (
    SELECT *,
           concat(replace((rate::BIGINT * 0.01)::VARCHAR, '.', ','), '%') AS rate_text,
           CASE side WHEN 1 THEN '+' || replace((abs(gap)::BIGINT * 0.01)::VARCHAR, '.', ',') || '% ACIMA'
                     WHEN -1 THEN '-' || replace((abs(gap)::BIGINT * 0.01)::VARCHAR, '.', ',') || '% ABAIXO'
                     ELSE '0% (NA META)' END AS deviation_text
    FROM classified
)
SELECT block_title, row_number() OVER (PARTITION BY block_title ORDER BY is_total, branch_id)::INT AS line_no,
       branch_id, if(is_total, 'TOTAL', coalesce(branch_label, branch_id)) AS branch_text,
       'R$ ' || if(cut_value < 0, '-', '') || replace(format('{:,}', trunc(abs(cut_value))::BIGINT), ',', '.')
           || ',' || right(cut_value::VARCHAR, 2) AS cut_text,
       rate_text, deviation_text,
       'R$ ' || if(revenue < 0, '-', '') || replace(format('{:,}', trunc(abs(revenue))::BIGINT), ',', '.')
           || ',' || right(revenue::VARCHAR, 2) AS revenue_text,
       deviation_text LIKE '%ACIMA' AS is_above, is_total
FROM texts LEFT JOIN branch_labels USING (branch_id)
