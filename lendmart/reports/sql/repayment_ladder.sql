-- The reporting month's debt, spread evenly over each loan's remaining repayment years.
WITH spans AS (
    SELECT
        country_code,
        borrowers_obligation_usd,
        greatest(year(first_repayment_date), 2025) AS first_year,
        greatest(first_year, year(last_repayment_date)) AS last_year,
        if(last_repayment_date IS NULL, [NULL], generate_series(first_year, last_year)) AS years
    FROM closing_balances
    WHERE borrowers_obligation_usd > 0
)
SELECT country_code, due_year, count(*) AS loan_count, sum(borrowers_obligation_usd::DOUBLE / len(years)) AS due_usd
FROM (SELECT *, unnest(years) AS due_year FROM spans)
GROUP BY ALL
