-- The average price of each branch's priced cuts of a product.
SELECT branch_id, product_id,
       sum(qty * unit_price)::DOUBLE / nullif(sum(qty) FILTER (unit_price IS NOT NULL), 0) AS average_price
FROM cuts
GROUP BY ALL
