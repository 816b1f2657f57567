-- Each month's products in classes by cut value.
WITH by_product AS (
    SELECT strftime(ts, '%Y-%m') AS report_month, product_id,
           round(coalesce(sum(qty * unit_price), 0), 2)::DECIMAL(18,2) AS cut_value
    FROM cuts WHERE ts IS NOT NULL AND branch_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER ranking AS value_rank, sum(cut_value) OVER ranking AS running,
           sum(cut_value) OVER (PARTITION BY report_month) AS total
    FROM by_product WHERE cut_value > 0
    WINDOW ranking AS (PARTITION BY report_month ORDER BY cut_value DESC, product_id)
)
SELECT report_month, product_id, cut_value, value_rank, running::DOUBLE / total::DOUBLE AS running_share,
       CASE WHEN running - cut_value < 0.8 * total THEN 'A'
            WHEN running - cut_value < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
