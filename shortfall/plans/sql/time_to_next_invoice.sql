-- The next invoice to another order, searched cut by cut.
WITH searched AS (
    SELECT branch_id, product_id, order_id, ts,
           (SELECT min(i.ts) FROM invoice_lines i
            WHERE i.branch_id = c.branch_id AND i.product_id = c.product_id AND i.amount > 0 AND i.ts > c.ts
              AND coalesce(i.order_id != c.order_id, true)) AS next_invoice_ts
    FROM cuts c
    WHERE ts IS NOT NULL AND branch_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT *, (epoch_us(next_invoice_ts) - epoch_us(ts)) // 1000000 AS wait_seconds FROM searched
