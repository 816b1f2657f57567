-- Value cut and invoiced, and products lost, for each order with cuts.
WITH delivered AS (
    SELECT DISTINCT order_id, branch_id, product_id, true AS was_delivered FROM invoice_lines WHERE amount > 0
),
cut_orders AS (
    SELECT order_id, branch_id, round(coalesce(sum(qty * unit_price), 0), 2)::DECIMAL(18,2) AS cut_value,
           count(DISTINCT product_id) AS products_cut,
           count(DISTINCT product_id) FILTER (was_delivered IS NULL) AS products_lost
    FROM cuts LEFT JOIN delivered USING (order_id, branch_id, product_id)
    WHERE order_id IS NOT NULL AND branch_id IS NOT NULL
    GROUP BY ALL
),
invoiced AS (
    SELECT order_id, branch_id, round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue
    FROM invoice_lines GROUP BY ALL
)
SELECT order_id, branch_id, order_status, cut_value, coalesce(revenue, 0) AS revenue, products_cut, products_lost,
       100 * cut_value::DOUBLE / nullif(revenue, 0)::DOUBLE AS rate_pct
FROM cut_orders LEFT JOIN invoiced USING (order_id, branch_id) LEFT JOIN order_headers USING (order_id, branch_id)
