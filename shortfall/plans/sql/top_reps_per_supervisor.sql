-- Each team's five reps with the greatest cut value, by month.
WITH totals AS (
    SELECT strftime(ts, '%Y-%m') AS report_month, supervisor_id, rep_id, count(DISTINCT order_id) AS order_count,
           round(coalesce(sum(qty * unit_price), 0), 2)::DECIMAL(18,2) AS cut_value
    FROM cuts JOIN order_headers USING (order_id, branch_id)
    WHERE ts IS NOT NULL AND supervisor_id IS NOT NULL AND rep_id IS NOT NULL
    GROUP BY ALL
)
SELECT report_month, supervisor_id,
       row_number() OVER (PARTITION BY report_month, supervisor_id ORDER BY cut_value DESC, rep_id)::INT AS top_rank,
       rep_id, upper(concat(supervisor_id, ' - ', supervisor_name)) AS supervisor,
       concat(rep_id, ' - ', rep_name) AS rep, order_count, cut_value
FROM totals LEFT JOIN supervisors USING (supervisor_id) LEFT JOIN reps USING (rep_id)
QUALIFY top_rank <= 5
