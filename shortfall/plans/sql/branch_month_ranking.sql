-- Branches ranked by their rate to eight places, which is rounded in integers.
WITH movements AS (
    SELECT * FROM (
        SELECT branch_id, ts, qty * unit_price AS cut, NULL AS amount FROM cuts
        UNION ALL
        SELECT branch_id, ts, NULL, amount FROM invoice_lines
    ) WHERE ts IS NOT NULL AND branch_id IS NOT NULL
),
figures AS (
    SELECT date_trunc('month', ts) AS month_start, branch_id,
           round(coalesce(sum(cut), 0), 2)::DECIMAL(18,2) AS cut_value,
           round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue
    FROM movements
    GROUP BY ALL
),
cents AS (
    SELECT *, (cut_value * 100)::HUGEINT * sign(revenue) AS c, nullif(abs(revenue * 100)::HUGEINT, 0) AS r FROM figures
),
ranked AS (
    SELECT *, 100 * cut_value::DOUBLE / nullif(revenue, 0)::DOUBLE AS rate_pct,
           rank() OVER (PARTITION BY month_start
                        ORDER BY sign(c) * ((20000000000 * abs(c) + r) // (2 * r)))::INT AS place
    FROM cents WHERE revenue > 0
)
SELECT strftime(m.month_start, '%Y-%m') AS report_month, m.branch_id, m.cut_value, m.revenue, m.rate_pct,
       m.place AS branch_rank, p.rate_pct AS previous_rate_pct, p.place AS previous_rank
FROM ranked m LEFT JOIN ranked p ON p.branch_id = m.branch_id AND p.month_start + INTERVAL 1 MONTH = m.month_start
