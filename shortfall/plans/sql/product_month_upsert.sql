-- Monthly product totals from one pass over everything.
SELECT strftime(ts, '%Y-%m') AS report_month, branch_id, product_id,
       coalesce(sum(qty), 0)::DECIMAL(24,3) AS cut_qty,
       round(coalesce(sum(qty * unit_price), 0), 2)::DECIMAL(18,2) AS cut_value,
       count(DISTINCT order_id) AS order_count,
       max(1 + (loaded_at >= DATE '2024-02-01')::INT + (loaded_at >= DATE '2024-03-15')::INT) AS last_delivery
FROM cuts
WHERE ts IS NOT NULL AND branch_id IS NOT NULL AND product_id IS NOT NULL AND order_id IS NOT NULL
GROUP BY ALL
