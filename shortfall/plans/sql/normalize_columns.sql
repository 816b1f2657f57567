-- Invoice lines under upper-case names.
SELECT branch_id AS BRANCH_ID, ts AS TS, amount AS AMOUNT, order_id AS ORDER_ID, product_id AS PRODUCT_ID,
       loaded_at AS LOADED_AT
FROM invoice_lines
