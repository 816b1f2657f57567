-- Each cut's date as text.
SELECT branch_id, product_id, order_id, ts, strftime(ts, '%d/%m/%Y') AS date_text FROM cuts
