-- Rows, nulls and distinct values of every column of the seven source tables.
WITH profile(table_name, column_name, row_count, filled, distinct_count) AS (
    SELECT 'cuts', 'branch_id', count(*), count(branch_id), count(DISTINCT branch_id) FROM cuts
    UNION ALL SELECT 'cuts', 'product_id', count(*), count(product_id), count(DISTINCT product_id) FROM cuts
    UNION ALL SELECT 'cuts', 'order_id', count(*), count(order_id), count(DISTINCT order_id) FROM cuts
    UNION ALL SELECT 'cuts', 'ts', count(*), count(ts), count(DISTINCT ts) FROM cuts
    UNION ALL SELECT 'cuts', 'qty', count(*), count(qty), count(DISTINCT qty) FROM cuts
    UNION ALL SELECT 'cuts', 'unit_price', count(*), count(unit_price), count(DISTINCT unit_price) FROM cuts
    UNION ALL SELECT 'cuts', 'loaded_at', count(*), count(loaded_at), count(DISTINCT loaded_at) FROM cuts
    UNION ALL SELECT 'invoice_lines', 'branch_id', count(*), count(branch_id), count(DISTINCT branch_id)
              FROM invoice_lines
    UNION ALL SELECT 'invoice_lines', 'ts', count(*), count(ts), count(DISTINCT ts) FROM invoice_lines
    UNION ALL SELECT 'invoice_lines', 'amount', count(*), count(amount), count(DISTINCT amount) FROM invoice_lines
    UNION ALL SELECT 'invoice_lines', 'order_id', count(*), count(order_id), count(DISTINCT order_id)
              FROM invoice_lines
    UNION ALL SELECT 'invoice_lines', 'product_id', count(*), count(product_id), count(DISTINCT product_id)
              FROM invoice_lines
    UNION ALL SELECT 'invoice_lines', 'loaded_at', count(*), count(loaded_at), count(DISTINCT loaded_at)
              FROM invoice_lines
    UNION ALL SELECT 'products', 'product_id', count(*), count(product_id), count(DISTINCT product_id)
              FROM products
    UNION ALL SELECT 'products', 'description', count(*), count(description), count(DISTINCT description)
              FROM products
    UNION ALL SELECT 'stock', 'branch_id', count(*), count(branch_id), count(DISTINCT branch_id) FROM stock
    UNION ALL SELECT 'stock', 'product_id', count(*), count(product_id), count(DISTINCT product_id) FROM stock
    UNION ALL SELECT 'stock', 'on_hand_qty', count(*), count(on_hand_qty), count(DISTINCT on_hand_qty) FROM stock
    UNION ALL SELECT 'stock', 'blocked_qty', count(*), count(blocked_qty), count(DISTINCT blocked_qty) FROM stock
    UNION ALL SELECT 'stock', 'indemnity_qty', count(*), count(indemnity_qty), count(DISTINCT indemnity_qty)
              FROM stock
    UNION ALL SELECT 'order_headers', 'order_id', count(*), count(order_id), count(DISTINCT order_id)
              FROM order_headers
    UNION ALL SELECT 'order_headers', 'branch_id', count(*), count(branch_id), count(DISTINCT branch_id)
              FROM order_headers
    UNION ALL SELECT 'order_headers', 'order_status', count(*), count(order_status), count(DISTINCT order_status)
              FROM order_headers
    UNION ALL SELECT 'order_headers', 'supervisor_id', count(*), count(supervisor_id), count(DISTINCT supervisor_id)
              FROM order_headers
    UNION ALL SELECT 'order_headers', 'rep_id', count(*), count(rep_id), count(DISTINCT rep_id) FROM order_headers
    UNION ALL SELECT 'supervisors', 'supervisor_id', count(*), count(supervisor_id), count(DISTINCT supervisor_id)
              FROM supervisors
    UNION ALL SELECT 'supervisors', 'supervisor_name', count(*), count(supervisor_name), count(DISTINCT supervisor_name)
              FROM supervisors
    UNION ALL SELECT 'reps', 'rep_id', count(*), count(rep_id), count(DISTINCT rep_id) FROM reps
    UNION ALL SELECT 'reps', 'rep_name', count(*), count(rep_name), count(DISTINCT rep_name) FROM reps
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count, distinct_count FROM profile
