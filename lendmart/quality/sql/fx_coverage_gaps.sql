-- The runs of days without a rate, per currency of a listed country.
WITH expected AS (
    SELECT
        currency,
        count(*) AS country_count,
        unnest(generate_series(DATE '2021-01-01', DATE '2025-05-31', INTERVAL 1 DAY))::DATE AS reported_date
    FROM countries
    WHERE currency IS NOT NULL
    GROUP BY currency
),
uncovered AS (
    SELECT *, reported_date - (row_number() OVER (PARTITION BY currency ORDER BY reported_date))::INT AS run
    FROM expected
    ANTI JOIN rates USING (currency, reported_date)
)
SELECT currency, min(reported_date) AS gap_start, max(reported_date) AS gap_end, count(*) AS day_count, country_count
FROM uncovered
GROUP BY currency, country_count, run
