-- Each country's mean and closing rate per month.
SELECT
    md5(iso2_code) AS country_id,
    iso2_code AS country_code,
    last_day(reported_date) AS month,
    currency,
    count(*) AS day_count,
    avg(fx_rate::DOUBLE) AS lcu_per_usd,
    arg_max(fx_rate, reported_date) AS month_end_rate
FROM countries
JOIN rates USING (currency)
GROUP BY ALL
