-- The rows of the loan history that hold on each day.
SELECT calendar_date, country_code, count(*) AS loan_count, coalesce(sum(borrowers_obligation_usd), 0) AS obligation_usd
FROM dim_date
JOIN loan_history ON calendar_date BETWEEN valid_from AND valid_to
WHERE calendar_date BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
GROUP BY ALL
