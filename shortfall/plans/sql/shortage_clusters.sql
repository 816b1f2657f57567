-- Clusters by following every chain of links, which suits small inputs only.
WITH RECURSIVE lines AS (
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
),
links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS partner
    FROM pairs WHERE 10 * shared_orders >= orders_a + orders_b - shared_orders
),
reach(product_id, reached) AS (
    SELECT product_id, product_id FROM links
    UNION
    SELECT r.product_id, l.partner FROM reach r JOIN links l ON l.product_id = r.reached
)
SELECT product_id, min(reached) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM links l WHERE l.product_id = reach.product_id) AS link_count
FROM reach
GROUP BY product_id
