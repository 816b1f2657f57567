-- Stock rows with their available quantity.
WITH available AS (
    SELECT branch_id, product_id, available_qty FROM availability WHERE stock_mode = 'V'
)
SELECT * FROM stock LEFT JOIN available USING (branch_id, product_id)
