-- Whether stock would cover the cuts of March 2024.
WITH totals AS (
    SELECT branch_id, product_id,
           coalesce(sum(qty), 0)::DECIMAL(24,3) AS cut_qty,
           round(coalesce(sum(qty * unit_price), 0), 2)::DECIMAL(18,2) AS cut_value,
           count(DISTINCT order_id) AS order_count
    FROM cuts
    WHERE order_id IS NOT NULL AND ts::DATE BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
    GROUP BY ALL
),
available AS (
    SELECT branch_id, product_id, available_qty FROM availability WHERE stock_mode = 'V'
),
stocked AS (
    SELECT branch_id, product_id, count(*) AS stock_rows, max(blocked_qty) AS blocked FROM stock GROUP BY ALL
)
SELECT branch_id, product_id, cut_qty, available_qty, coalesce(blocked, 0) AS blocked_qty,
       CASE WHEN stock_rows IS NULL THEN 'not_stocked'
            WHEN available_qty IS NULL THEN 'unknown'
            WHEN available_qty >= cut_qty THEN 'covered'
            WHEN available_qty + blocked_qty >= cut_qty THEN 'blocked'
            ELSE 'short' END AS cover
FROM totals LEFT JOIN stocked USING (branch_id, product_id) LEFT JOIN available USING (branch_id, product_id)
WHERE cut_qty > 0 AND branch_id IS NOT NULL AND product_id IS NOT NULL
