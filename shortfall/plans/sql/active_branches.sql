-- The branches with business in each month.
WITH active AS (
    SELECT strftime(ts, '%Y-%m') AS report_month, branch_id FROM cuts WHERE ts IS NOT NULL AND branch_id IS NOT NULL
    UNION
    SELECT strftime(ts, '%Y-%m'), branch_id FROM invoice_lines WHERE ts IS NOT NULL AND branch_id IS NOT NULL
)
SELECT * FROM active
