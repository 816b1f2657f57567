-- Figures as reported and as they finally stand, where rows came late.
WITH movements AS (
    SELECT * FROM (
        SELECT branch_id, ts, loaded_at, qty * unit_price AS cut, NULL AS amount FROM cuts
        UNION ALL
        SELECT branch_id, ts, loaded_at, NULL, amount FROM invoice_lines
    ) WHERE ts IS NOT NULL AND branch_id IS NOT NULL
),
days AS (
    SELECT ts::DATE AS report_day, branch_id, count(*) FILTER (late) AS late_rows,
           round(coalesce(sum(if(late, NULL, cut)), 0), 2)::DECIMAL(18,2) AS reported_cut,
           round(coalesce(sum(if(late, NULL, amount)), 0), 2)::DECIMAL(18,2) AS reported_revenue,
           round(coalesce(sum(cut), 0), 2)::DECIMAL(18,2) AS final_cut,
           round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS final_revenue
    FROM (SELECT *, loaded_at >= ts::DATE + INTERVAL 32 HOURS AS late FROM movements)
    GROUP BY ALL
)
SELECT *,
       if(reported_revenue = 0, 'undefined', ['below', 'on_target', 'above'][
           2 + sign(reported_cut - 0.0003 * reported_revenue) * sign(reported_revenue)]) AS reported_status,
       if(final_revenue = 0, 'undefined', ['below', 'on_target', 'above'][
           2 + sign(final_cut - 0.0003 * final_revenue) * sign(final_revenue)]) AS final_status
FROM days
WHERE late_rows > 0
