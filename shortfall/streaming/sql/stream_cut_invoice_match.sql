-- All matches once all rows have arrived.
SELECT order_id, branch_id, product_id, c.ts AS cut_ts, i.ts AS invoice_ts, qty AS cut_qty, amount
FROM cuts c JOIN invoice_lines i USING (order_id, branch_id, product_id)
WHERE amount > 0 AND i.ts BETWEEN c.ts - INTERVAL 1 HOUR AND c.ts + INTERVAL 72 HOURS
