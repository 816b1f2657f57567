-- Rows that fail each lookup, checked one by one.
WITH available AS (
    SELECT branch_id, product_id, available_qty FROM availability WHERE stock_mode = 'V'
),
checked(check_name, code, id, fails) AS (
    SELECT 'cut_product', '', product_id,
           (SELECT count(*) FROM products m WHERE m.product_id = t.product_id) = 0
    FROM cuts t
    UNION ALL
    SELECT 'cut_stock', branch_id, product_id,
           (SELECT count(*) FROM stock m WHERE m.branch_id = t.branch_id AND m.product_id = t.product_id) = 0
    FROM cuts t
    UNION ALL
    SELECT 'cut_header', branch_id, order_id,
           (SELECT count(*) FROM order_headers m WHERE m.branch_id = t.branch_id AND m.order_id = t.order_id) = 0
    FROM cuts t
    UNION ALL
    SELECT 'header_supervisor', '', supervisor_id,
           (SELECT count(*) FROM supervisors m WHERE m.supervisor_id = t.supervisor_id) = 0
    FROM order_headers t
    UNION ALL
    SELECT 'header_rep', '', rep_id,
           (SELECT count(*) FROM reps m WHERE m.rep_id = t.rep_id) = 0
    FROM order_headers t
    UNION ALL
    SELECT 'stock_availability', branch_id, product_id,
           (SELECT count(*) FROM available m WHERE m.branch_id = t.branch_id AND m.product_id = t.product_id) = 0
    FROM stock t
    UNION ALL
    SELECT 'stock_repeated', branch_id, product_id,
           (SELECT count(*) FROM stock m WHERE m.branch_id = t.branch_id AND m.product_id = t.product_id) > 1
    FROM stock t
),
checks(check_name) AS (
    VALUES ('cut_product'), ('cut_stock'), ('cut_header'), ('header_supervisor'), ('header_rep'),
           ('stock_availability'), ('stock_repeated')
)
SELECT check_name, count(*) FILTER (NOT has_key) AS null_key_rows, count(*) FILTER (has_key) AS checked_rows,
       count(*) FILTER (has_key AND fails) AS failed_rows,
       count(DISTINCT (code, id)) FILTER (has_key AND fails) AS failed_keys
FROM checks LEFT JOIN (SELECT *, code IS NOT NULL AND id IS NOT NULL AS has_key FROM checked) USING (check_name)
GROUP BY check_name
