-- All cuts.
SELECT branch_id, product_id, order_id, ts, qty, unit_price, loaded_at FROM cuts
