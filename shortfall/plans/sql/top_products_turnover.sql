-- Each branch's top five against that of the month before.
WITH totals AS (
    SELECT date_trunc('month', ts) AS month_start, branch_id, product_id,
           coalesce(sum(qty), 0)::DECIMAL(24,3) AS cut_qty,
           round(coalesce(sum(qty * unit_price), 0), 2)::DECIMAL(18,2) AS cut_value,
           count(DISTINCT order_id) AS order_count
    FROM cuts
    WHERE order_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
),
regrouped AS (
    SELECT month_start, branch_id, product_id, description, sum(cut_qty)::DECIMAL(24,3) AS cut_qty,
           sum(order_count)::BIGINT AS order_count, sum(cut_value)::DECIMAL(18,2) AS cut_value
    FROM totals JOIN stock USING (branch_id, product_id) JOIN products USING (product_id)
    WHERE description IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY month_start, branch_id ORDER BY cut_value DESC, product_id)::INT AS top_rank
    FROM regrouped
    QUALIFY top_rank <= 5
),
previous AS (
    SELECT month_start + INTERVAL 1 MONTH AS month_start, branch_id, product_id, top_rank AS previous_rank FROM ranked
),
compared AS (
    SELECT * FROM ranked FULL JOIN previous USING (month_start, branch_id, product_id)
)
SELECT strftime(month_start, '%Y-%m') AS report_month, branch_id, product_id, top_rank, previous_rank,
       CASE WHEN previous_rank IS NULL THEN 'entered' WHEN top_rank IS NULL THEN 'left' ELSE 'stayed' END AS movement
FROM compared c
WHERE EXISTS (SELECT 1 FROM ranked r WHERE r.month_start = c.month_start AND r.branch_id = c.branch_id)
