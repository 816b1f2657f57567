-- Daily branch totals from one pass over everything.
WITH movements AS (
    SELECT * FROM (
        SELECT branch_id, ts, loaded_at, qty * unit_price AS cut, NULL AS amount FROM cuts
        UNION ALL
        SELECT branch_id, ts, loaded_at, NULL, amount FROM invoice_lines
    ) WHERE ts IS NOT NULL AND branch_id IS NOT NULL
)
SELECT ts::DATE AS report_day, branch_id,
       round(coalesce(sum(cut), 0), 2)::DECIMAL(18,2) AS cut_value,
       round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue,
       max(1 + (loaded_at >= DATE '2024-02-01')::INT + (loaded_at >= DATE '2024-03-15')::INT) AS last_delivery
FROM movements
GROUP BY ALL
