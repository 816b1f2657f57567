-- Cuts by branch in February 2024, to the last whole second.
SELECT branch_id, count(*) AS cut_rows, count(DISTINCT order_id) AS order_count,
       round(coalesce(sum(qty * unit_price), 0), 2)::DECIMAL(18,2) AS cut_value
FROM cuts
WHERE ts BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-02-29 23:59:59'
GROUP BY branch_id
