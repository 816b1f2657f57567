-- Each day's net revenue.
WITH branches AS (
    SELECT ts::DATE AS report_day, branch_id, round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue
    FROM invoice_lines
    WHERE ts IS NOT NULL AND branch_id IS NOT NULL
    GROUP BY ALL
)
SELECT report_day, sum(revenue)::DECIMAL(18,2) AS day_revenue, sum(revenue) > 0 AS had_revenue
FROM branches GROUP BY report_day
