-- The calendar, and any other day that has facts, with the facts dated on each day.
WITH days AS (
    SELECT calendar_date FROM dim_date
    UNION SELECT balance_date FROM fact_loan_balances
    UNION SELECT reported_date FROM fact_fx_rates
)
SELECT
    *,
    (SELECT count(*) FROM fact_loan_balances WHERE balance_date IS NOT DISTINCT FROM days.calendar_date)
        AS balance_count,
    (SELECT count(*) FROM fact_fx_rates WHERE reported_date = days.calendar_date) AS rate_count
FROM days
LEFT JOIN dim_date USING (calendar_date)
