-- Each active branch's monthly cut value.
WITH active AS (
    SELECT strftime(ts, '%Y-%m') AS report_month, branch_id FROM cuts WHERE ts IS NOT NULL AND branch_id IS NOT NULL
    UNION
    SELECT strftime(ts, '%Y-%m'), branch_id FROM invoice_lines WHERE ts IS NOT NULL AND branch_id IS NOT NULL
)
SELECT *,
       (SELECT round(coalesce(sum(qty * unit_price), 0), 2)::DECIMAL(18,2) FROM cuts c
        WHERE c.branch_id = a.branch_id AND strftime(c.ts, '%Y-%m') = a.report_month) AS cut_value
FROM active a
