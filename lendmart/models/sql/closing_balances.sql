-- The balances of the reporting month.
SELECT * FROM balances WHERE month = DATE '2024-12-31'
