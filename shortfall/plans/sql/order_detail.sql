-- The order detail of March 2024 through the 20th.
SELECT strftime(ts, '%d/%m/%Y') AS date_text, branch_id, order_id, order_status,
       upper(concat(supervisor_id, ' - ', supervisor_name)) AS supervisor,
       concat(rep_id, ' - ', rep_name) AS rep,
       product_id, description, qty AS cut_qty, round(qty * unit_price, 2)::DECIMAL(18,2) AS cut_value
FROM cuts
JOIN products USING (product_id)
JOIN stock USING (branch_id, product_id)
LEFT JOIN order_headers USING (order_id, branch_id)
LEFT JOIN supervisors USING (supervisor_id)
LEFT JOIN reps USING (rep_id)
WHERE order_id IS NOT NULL AND ts::DATE BETWEEN DATE '2024-03-01' AND DATE '2024-03-20'
ORDER BY ts DESC, branch_id, qty * unit_price DESC NULLS FIRST, description NULLS LAST
