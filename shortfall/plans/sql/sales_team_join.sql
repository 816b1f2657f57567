-- Every cut with its sales team.
SELECT branch_id, product_id, order_id, ts,
       upper(concat(supervisor_id, ' - ', supervisor_name)) AS supervisor,
       concat(rep_id, ' - ', rep_name) AS rep
FROM cuts
LEFT JOIN order_headers USING (order_id, branch_id)
LEFT JOIN supervisors USING (supervisor_id)
LEFT JOIN reps USING (rep_id)
