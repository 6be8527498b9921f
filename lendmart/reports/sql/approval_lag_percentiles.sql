-- The days from approval to effectiveness, by region and approval year.
WITH lags AS (SELECT *, effective_date_most_recent - board_approval_date AS days FROM latest_balances)
SELECT
    region,
    year(board_approval_date) AS approval_year,
    count(*) AS loan_count,
    quantile_cont(days, 0.5) AS median_days,
    quantile_cont(days, 0.9) AS p90_days,
    max(days) AS max_days
FROM lags
WHERE days >= 0 AND effective_date_most_recent <= end_of_period
GROUP BY ALL
