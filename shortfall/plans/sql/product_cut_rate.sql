-- Each product's monthly rate.
WITH movements AS (
    SELECT * FROM (
        SELECT branch_id, ts, product_id, qty * unit_price AS cut, NULL AS amount FROM cuts
        UNION ALL
        SELECT branch_id, ts, product_id, NULL, amount FROM invoice_lines
    ) WHERE ts IS NOT NULL AND branch_id IS NOT NULL
),
by_product AS (
    SELECT strftime(ts, '%Y-%m') AS report_month, product_id, description,
           round(coalesce(sum(cut), 0), 2)::DECIMAL(18,2) AS cut_value,
           round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue
    FROM movements LEFT JOIN products USING (product_id)
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * cut_value::DOUBLE / nullif(revenue, 0)::DOUBLE AS rate_pct,
       CASE WHEN revenue = 0 THEN 'undefined'
            ELSE ['below', 'on_target', 'above'][2 + sign(cut_value - 0.0003 * revenue) * sign(revenue)] END AS status
FROM by_product
