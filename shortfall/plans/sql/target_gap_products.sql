-- The fewest products that account for each branch's monthly excess.
WITH movements AS (
    SELECT * FROM (
        SELECT branch_id, ts, product_id, qty * unit_price AS cut, NULL AS amount FROM cuts
        UNION ALL
        SELECT branch_id, ts, product_id, NULL, amount FROM invoice_lines
    ) WHERE ts IS NOT NULL AND branch_id IS NOT NULL
),
branches AS (
    SELECT strftime(ts, '%Y-%m') AS report_month, branch_id,
           round(coalesce(sum(cut), 0), 2)::DECIMAL(18,2) AS cut_value,
           round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue
    FROM movements
    GROUP BY ALL
),
excess AS (
    SELECT report_month, branch_id, round(cut_value - 0.0003 * revenue, 2)::DECIMAL(18,2) AS excess_value
    FROM branches WHERE revenue > 0
),
by_product AS (
    SELECT strftime(ts, '%Y-%m') AS report_month, branch_id, product_id,
           round(coalesce(sum(cut), 0), 2)::DECIMAL(18,2) AS cut_value,
           round(coalesce(sum(amount), 0), 2)::DECIMAL(18,2) AS revenue
    FROM movements
    GROUP BY ALL
)
SELECT report_month, branch_id, row_number() OVER ranking::INT AS gap_rank, product_id, cut_value,
       sum(cut_value) OVER ranking::DECIMAL(18,2) AS running_value, excess_value
FROM by_product JOIN excess USING (report_month, branch_id)
WHERE excess_value > 0 AND cut_value > 0 AND product_id IS NOT NULL
WINDOW ranking AS (PARTITION BY report_month, branch_id ORDER BY cut_value DESC, product_id)
QUALIFY running_value - cut_value < excess_value
