-- The indicator of every day and month against each branch's own target, and TOTAL against their mean.
WITH facts AS (
    SELECT branch_id, ts, qty * unit_price AS cut, NULL AS amount FROM cuts
    UNION ALL
    SELECT branch_id, ts, NULL, amount FROM invoice_lines
),
branches AS (
    SELECT period_kind, date_trunc(period_kind, ts)::DATE AS first_day, branch_id,
           round(coalesce(sum(cut), 0), 2)::DECIMAL(18,2) AS cut_value,
           round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue
    FROM (SELECT *, unnest(['day', 'month']) AS period_kind FROM facts)
    WHERE ts IS NOT NULL AND branch_id IS NOT NULL
    GROUP BY ALL
),
targeted AS (
    SELECT *, (1000000 * coalesce((
        SELECT target_pct FROM branch_targets t
        WHERE t.branch_id = branches.branch_id AND valid_from <= first_day AND target_pct IS NOT NULL
        ORDER BY valid_from DESC, target_pct LIMIT 1
    ), 0.03))::HUGEINT AS millionths
    FROM branches
),
lines AS (
    SELECT period_kind, first_day, branch_id, false AS is_total, cut_value, revenue, millionths, 1 AS n FROM targeted
    UNION ALL
    SELECT period_kind, first_day, 'TOTAL', true, sum(cut_value), sum(revenue), sum(millionths), count(*)
    FROM targeted GROUP BY period_kind, first_day
),
-- In whole numbers: the rate is cut / cents, and its distance from the target is gap / (cents * n * 1000000).
whole AS (
    SELECT *, nullif(abs(revenue * 100)::HUGEINT, 0) AS cents, sign(revenue) * (cut_value * 10000)::HUGEINT AS cut,
           cut * n * 1000000 - millionths * cents AS gap,
           sign(cut) * ((abs(cut) * 200 + cents) // (2 * cents)) AS rate_hundredths
    FROM lines
)
SELECT period_kind, first_day, branch_id, is_total, cut_value::DECIMAL(18,2) AS cut_value,
       revenue::DECIMAL(18,2) AS revenue, millionths / (n * 1e6) AS target_pct, cut / cents AS rate_pct,
       (sign(gap) * ((abs(gap) + cents * n * 5000) // (cents * n * 10000))::BIGINT * 0.01)::DECIMAL(18,2) AS deviation_pp,
       coalesce(
           ['below', 'on_target', 'above'][sign(if(is_total, rate_hundredths * n * 10000 - millionths, gap)) + 2],
           'undefined'
       ) AS status
FROM whole
