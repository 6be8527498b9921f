-- The country list, keyed by its two-letter code.
SELECT
    md5(iso2_code) AS country_id, country, country_code AS country_code_alpha_3, iso2_code AS country_code,
    region, income_group, lending_type, currency
FROM countries
