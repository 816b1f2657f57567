-- The control totals of the report of 2024-03-20.
WITH periods(kind, first_day, last_day) AS (
    VALUES ('day', DATE '2024-03-19', DATE '2024-03-19'), ('month', DATE '2024-03-01', DATE '2024-03-20')
),
movements AS (
    SELECT * FROM (
        SELECT branch_id, ts, qty * unit_price AS cut, NULL AS amount FROM cuts
        UNION ALL
        SELECT branch_id, ts, NULL, amount FROM invoice_lines
    ) WHERE ts IS NOT NULL AND branch_id IS NOT NULL
),
branches AS (
    SELECT kind, branch_id,
           round(coalesce(sum(cut), 0), 2)::DECIMAL(18,2) AS cut_value,
           round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue
    FROM movements JOIN periods ON ts::DATE BETWEEN first_day AND last_day
    GROUP BY ALL
),
totals AS (
    SELECT kind, branch_id, product_id,
           coalesce(sum(qty), 0)::DECIMAL(24,3) AS cut_qty,
           round(coalesce(sum(qty * unit_price), 0), 2)::DECIMAL(18,2) AS cut_value,
           count(DISTINCT order_id) AS order_count
    FROM cuts JOIN periods ON ts::DATE BETWEEN first_day AND last_day
    WHERE order_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
),
written AS (
    SELECT 'cut_indicator_' || kind AS dataset, cut_value FROM branches
    UNION ALL
    SELECT 'cut_indicator_' || kind, NULL FROM periods
    UNION ALL
    SELECT 'product_summary_' || kind, cut_value
    FROM totals JOIN stock USING (branch_id, product_id) JOIN products USING (product_id)
    UNION ALL
    SELECT 'order_detail', round(qty * unit_price, 2)::DECIMAL(18,2)
    FROM cuts JOIN stock USING (branch_id, product_id) JOIN products USING (product_id)
    WHERE order_id IS NOT NULL AND ts::DATE BETWEEN DATE '2024-03-01' AND DATE '2024-03-20'
),
datasets(dataset, kind) AS (
    VALUES ('cut_indicator_day', 'day'), ('product_summary_day', 'day'), ('cut_indicator_month', 'month'),
           ('product_summary_month', 'month'), ('order_detail', 'month')
)
SELECT dataset, first_day, last_day, count(written.dataset) AS row_count,
       round(coalesce(sum(cut_value), 0), 2)::DECIMAL(18,2) AS cut_value
FROM datasets JOIN periods USING (kind) LEFT JOIN written USING (dataset)
GROUP BY ALL
