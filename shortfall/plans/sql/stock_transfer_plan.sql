-- Transfers as the overlaps of cumulated needs and surpluses.
WITH totals AS (
    SELECT branch_id, product_id,
           coalesce(sum(qty), 0)::DECIMAL(24,3) AS cut_qty,
           round(coalesce(sum(qty * unit_price), 0), 2)::DECIMAL(18,2) AS cut_value,
           count(DISTINCT order_id) AS order_count
    FROM cuts
    WHERE order_id IS NOT NULL AND ts::DATE BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
    GROUP BY ALL
),
available AS (
    SELECT branch_id, product_id, available_qty FROM availability WHERE stock_mode = 'V'
),
balances AS (
    SELECT branch_id, product_id, greatest(available_qty, 0) - greatest(coalesce(cut_qty, 0), 0) AS balance
    FROM available LEFT JOIN totals USING (branch_id, product_id)
    WHERE available_qty IS NOT NULL
),
stretches AS (
    SELECT *, sum(abs(balance)) OVER queue AS high, sum(abs(balance)) OVER queue - abs(balance) AS low
    FROM balances
    WINDOW queue AS (PARTITION BY product_id, sign(balance) ORDER BY abs(balance) DESC, branch_id)
)
SELECT product_id, s.branch_id AS from_branch, n.branch_id AS to_branch,
       (least(s.high, n.high) - greatest(s.low, n.low))::DECIMAL(24,3) AS transfer_qty
FROM stretches s JOIN stretches n USING (product_id)
WHERE s.balance > 0 AND n.balance < 0 AND s.low < n.high AND n.low < s.high
