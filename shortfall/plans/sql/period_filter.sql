-- The cuts of March 2024 through the 20th.
SELECT * FROM cuts WHERE ts::DATE BETWEEN DATE '2024-03-01' AND DATE '2024-03-20'
