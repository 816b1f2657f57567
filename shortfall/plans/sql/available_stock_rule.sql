-- Unblocked stock beside the source system's available stock.
WITH available AS (
    SELECT branch_id, product_id, available_qty FROM availability WHERE stock_mode = 'V'
)
SELECT branch_id, product_id, (coalesce(on_hand_qty, 0) - coalesce(blocked_qty, 0))::DECIMAL(24,3) AS rule_qty,
       available_qty, (rule_qty - available_qty)::DECIMAL(24,3) AS gap_qty
FROM stock LEFT JOIN available USING (branch_id, product_id)
