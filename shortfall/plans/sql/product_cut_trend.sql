-- A regression over all 156 days of every product.
WITH days AS (
    SELECT product_id, ts::DATE - DATE '2023-11-01' AS x, coalesce(sum(qty), 0) AS y
    FROM cuts
    WHERE product_id IS NOT NULL AND ts::DATE BETWEEN DATE '2023-11-01' AND DATE '2024-04-04'
    GROUP BY ALL
),
grid AS (
    SELECT product_id, unnest(range(156)) AS x FROM (SELECT DISTINCT product_id FROM days)
)
SELECT product_id, count(y)::INT AS cut_days,
       regr_slope(coalesce(y, 0), x) AS slope, regr_intercept(coalesce(y, 0), x) AS intercept
FROM grid LEFT JOIN days USING (product_id, x)
GROUP BY product_id
