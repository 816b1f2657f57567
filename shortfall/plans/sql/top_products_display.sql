-- The printed rankings of the run of 2024-03-20.
WITH periods(block_title, first_day, last_day) AS (
    VALUES ('Top 5 por Filial - Ontem', DATE '2024-03-19', DATE '2024-03-19'),
           ('Top 5 por Filial - Março/2024', DATE '2024-03-01', DATE '2024-03-20')
),
totals AS (
    SELECT block_title, branch_id, product_id,
           coalesce(sum(qty), 0)::DECIMAL(24,3) AS cut_qty,
           round(coalesce(sum(qty * unit_price), 0), 2)::DECIMAL(18,2) AS cut_value,
           count(DISTINCT order_id) AS order_count
    FROM cuts JOIN periods ON ts::DATE BETWEEN first_day AND last_day
    WHERE order_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
),
regrouped AS (
    SELECT block_title, branch_id, product_id, description, sum(cut_qty)::DECIMAL(24,3) AS cut_qty,
           sum(order_count)::BIGINT AS order_count, sum(cut_value)::DECIMAL(18,2) AS cut_value
    FROM totals JOIN stock USING (branch_id, product_id) JOIN products USING (product_id)
    WHERE description IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY block_title, branch_id ORDER BY cut_value DESC, product_id)::INT AS top_rank
    FROM regrouped
    QUALIFY top_rank <= 5
)
SELECT block_title, row_number() OVER (PARTITION BY block_title ORDER BY branch_id, top_rank)::INT AS line_no,
       branch_id, coalesce(branch_label, branch_id) AS branch_text, product_id, description,
       if(abs(cut_qty % 2) = 0.5, trunc(cut_qty), round(cut_qty))::BIGINT AS units, order_count,
       'R$ ' || if(cut_value < 0, '-', '') || replace(format('{:,}', trunc(abs(cut_value))::BIGINT), ',', '.')
           || ',' || right(cut_value::VARCHAR, 2) AS value_text
FROM ranked LEFT JOIN branch_labels USING (branch_id)
