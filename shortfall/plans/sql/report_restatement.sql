-- How late rows have changed each branch's figures in the reports that were published.
WITH listed AS (
    SELECT branch_id, product_id, count(*) AS lines FROM stock SEMI JOIN products USING (product_id) GROUP BY ALL
),
facts AS (
    SELECT branch_id, ts::DATE AS day, loaded_at, true AS is_cut, qty * unit_price AS cut, NULL AS amount,
           if(order_id IS NULL, 0, coalesce(lines, 0)) AS lines
    FROM cuts LEFT JOIN listed USING (branch_id, product_id)
    UNION ALL
    SELECT branch_id, ts::DATE, loaded_at, false, NULL, amount, 0 FROM invoice_lines
),
periods AS (
    SELECT DISTINCT run_date, unnest(['day', 'month']) AS period_kind FROM run_ledger WHERE run_date IS NOT NULL
),
counted AS (
    SELECT *, loaded_at < run_date + INTERVAL 8 HOUR AS is_old
    FROM periods JOIN facts ON day BETWEEN date_trunc(period_kind, run_date - 1)
        AND if(period_kind = 'day', run_date - 1, least(last_day(run_date - 1), run_date))
    WHERE branch_id IS NOT NULL AND (is_old OR day < run_date)
),
figures AS (
    SELECT run_date, period_kind, branch_id, count(*) FILTER (is_cut AND NOT is_old) AS late_cuts,
           round(coalesce(sum(cut) FILTER (is_old), 0), 2)::DECIMAL(18,2) AS old_cut,
           round(coalesce(sum(cut), 0), 2)::DECIMAL(18,2) AS new_cut,
           round(coalesce(sum(amount) FILTER (is_old), 0), 2)::DECIMAL(18,2) AS old_revenue,
           round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS new_revenue,
           coalesce(sum(lines) FILTER (is_old), 0)::BIGINT AS old_lines, sum(lines)::BIGINT AS new_lines
    FROM counted
    GROUP BY ALL
)
SELECT * FROM figures
QUALIFY (day(run_date) = 1 OR sum(old_revenue) FILTER (period_kind = 'day') OVER (PARTITION BY run_date) > 0)
    AND (late_cuts > 0 OR old_revenue <> new_revenue)
