-- Cut value by day and branch.
SELECT ts::DATE AS report_day, branch_id, round(coalesce(sum(qty * unit_price), 0), 2)::DECIMAL(18,2) AS cut_value
FROM cuts
WHERE ts IS NOT NULL AND branch_id IS NOT NULL
GROUP BY ALL
