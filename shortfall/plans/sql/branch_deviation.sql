-- Each branch's daily verdict.
WITH movements AS (
    SELECT * FROM (
        SELECT branch_id, ts, qty * unit_price AS cut, NULL AS amount FROM cuts
        UNION ALL
        SELECT branch_id, ts, NULL, amount FROM invoice_lines
    ) WHERE ts IS NOT NULL AND branch_id IS NOT NULL
),
branches AS (
    SELECT ts::DATE AS report_day, branch_id,
           round(coalesce(sum(cut), 0), 2)::DECIMAL(18,2) AS cut_value,
           round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue
    FROM movements
    GROUP BY ALL
),
figures AS (
    SELECT report_day, branch_id, false AS is_total, cut_value, revenue FROM branches
    UNION ALL
    SELECT report_day, 'TOTAL', true, sum(cut_value)::DECIMAL(18,2), sum(revenue)::DECIMAL(18,2)
    FROM branches GROUP BY report_day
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
SELECT report_day, branch_id, deviation_text FROM texts WHERE NOT is_total
