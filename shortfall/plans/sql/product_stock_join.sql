-- Stock rows of known products.
SELECT product_id, branch_id, on_hand_qty, blocked_qty, indemnity_qty, description
FROM stock JOIN products USING (product_id)
