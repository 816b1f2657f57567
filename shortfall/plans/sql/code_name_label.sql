-- Every order's sales team.
SELECT order_id, branch_id,
       upper(concat(supervisor_id, ' - ', supervisor_name)) AS supervisor,
       concat(rep_id, ' - ', rep_name) AS rep
FROM order_headers LEFT JOIN supervisors USING (supervisor_id) LEFT JOIN reps USING (rep_id)
