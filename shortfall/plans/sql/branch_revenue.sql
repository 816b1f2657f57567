-- Revenue by day and branch.
SELECT ts::DATE AS report_day, branch_id, round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue
FROM invoice_lines
WHERE ts IS NOT NULL AND branch_id IS NOT NULL
GROUP BY ALL
