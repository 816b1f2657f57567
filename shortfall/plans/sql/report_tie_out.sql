-- The bridge from the indicator's cut value to the summary's and the detail's.
WITH weighted AS (
    SELECT strftime(ts, '%Y-%m') AS report_month, branch_id, product_id, coalesce(qty * unit_price, 0) AS cut,
           if(order_id IS NULL, 0, (SELECT count(*) FROM stock s JOIN products USING (product_id)
                                    WHERE s.branch_id = c.branch_id AND s.product_id = c.product_id)) AS k
    FROM cuts c
    WHERE ts IS NOT NULL AND branch_id IS NOT NULL
),
by_product AS (
    SELECT report_month, branch_id, product_id, k, sum(cut) AS exact, sum(round(cut, 2)) AS by_line
    FROM weighted GROUP BY ALL
),
bridge AS (
    SELECT report_month, branch_id,
           round(sum(exact), 2)::DECIMAL(18,2) AS indicator_value,
           round(sum(if(k = 0, exact, 0)), 2)::DECIMAL(18,2) AS excluded_value,
           sum(k * round(exact, 2))::DECIMAL(18,2) AS summary_value,
           sum(greatest(k - 1, 0) * round(exact, 2))::DECIMAL(18,2) AS repeated_stock_value,
           sum(k * by_line)::DECIMAL(18,2) AS detail_value
    FROM by_product GROUP BY ALL
)
SELECT *, (indicator_value - excluded_value + repeated_stock_value - summary_value)::DECIMAL(18,2) AS rounding_gap
FROM bridge
