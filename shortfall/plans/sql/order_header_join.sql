-- Every cut with its header.
SELECT branch_id, product_id, order_id, ts, order_status, supervisor_id, rep_id
FROM cuts LEFT JOIN order_headers USING (order_id, branch_id)
