-- Each branch's top five for the run of 2024-03-20.
WITH periods(period_kind, first_day, last_day) AS (
    VALUES ('day', DATE '2024-03-19', DATE '2024-03-19'),
           ('month', DATE '2024-03-01', DATE '2024-03-20')
),
totals AS (
    SELECT period_kind, branch_id, product_id,
           coalesce(sum(qty), 0)::DECIMAL(24,3) AS cut_qty,
           round(coalesce(sum(qty * unit_price), 0), 2)::DECIMAL(18,2) AS cut_value,
           count(DISTINCT order_id) AS order_count
    FROM cuts JOIN periods ON ts::DATE BETWEEN first_day AND last_day
    WHERE order_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
),
regrouped AS (
    SELECT period_kind, branch_id, product_id, description, sum(cut_qty)::DECIMAL(24,3) AS cut_qty,
           sum(order_count)::BIGINT AS order_count, sum(cut_value)::DECIMAL(18,2) AS cut_value
    FROM totals JOIN stock USING (branch_id, product_id) JOIN products USING (product_id)
    WHERE description IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY period_kind, branch_id ORDER BY cut_value DESC, product_id)::INT AS top_rank
    FROM regrouped
    QUALIFY top_rank <= 5
)
SELECT period_kind, branch_id, top_rank, product_id, description, cut_qty, order_count, cut_value
FROM ranked
ORDER BY period_kind, branch_id, top_rank
