-- Unpriced cuts at the last known price.
WITH prices AS (
    SELECT product_id, ts AS price_ts, min(unit_price) AS last_price
    FROM cuts WHERE unit_price > 0 AND ts IS NOT NULL GROUP BY ALL
),
unpriced AS (
    SELECT * FROM cuts WHERE coalesce(unit_price, 0) = 0 AND product_id IS NOT NULL AND ts IS NOT NULL
)
SELECT branch_id, u.product_id, order_id, ts, qty, price_ts, last_price,
       round(qty * last_price, 2)::DECIMAL(18,2) AS estimated_value
FROM unpriced u ASOF LEFT JOIN prices p ON p.product_id = u.product_id AND u.ts >= p.price_ts
