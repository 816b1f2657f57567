-- Pairs of products by a plain self-join, which suits small inputs only.
WITH lines AS (
    SELECT DISTINCT order_id, product_id FROM cuts WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM lines
),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_orders,
           a.orders AS orders_a, b.orders AS orders_b
    FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT *, shared_orders / (orders_a + orders_b - shared_orders) AS overlap FROM pairs
