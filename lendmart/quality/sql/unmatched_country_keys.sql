-- The country codes that the list lacks, with the code that was probably meant.
SELECT
    country_code,
    country,
    count(*) AS row_count,
    count(DISTINCT loan_number) AS loan_count,
    max(end_of_period) AS last_period,
    coalesce(
        (SELECT iso2_code FROM countries WHERE iso2_code = upper(trim(facts.country_code, ' '))),
        (SELECT min(iso2_code) FROM countries WHERE countries.country = facts.country)
    ) AS suggested_code
FROM loan_rows AS facts
WHERE NOT EXISTS (FROM countries WHERE iso2_code = facts.country_code)
GROUP BY facts.country_code, facts.country
