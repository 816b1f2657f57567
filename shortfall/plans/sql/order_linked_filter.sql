-- Dated cuts with an order.
SELECT * FROM cuts WHERE ts IS NOT NULL AND order_id IS NOT NULL
