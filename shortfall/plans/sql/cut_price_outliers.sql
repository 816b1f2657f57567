-- Cuts priced far from the lower median.
WITH priced AS (
    SELECT * FROM cuts WHERE product_id IS NOT NULL AND unit_price > 0
),
medians AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY product_id HAVING count(*) >= 5
)
SELECT branch_id, product_id, order_id, ts, qty, unit_price, median_price,
       if(unit_price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (product_id)
WHERE unit_price > 5 * median_price OR 5 * unit_price < median_price
