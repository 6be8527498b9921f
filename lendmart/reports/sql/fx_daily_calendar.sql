-- Each currency's latest rate on every day.
WITH days AS (
    SELECT
        currency,
        unnest(generate_series(min(reported_date), (SELECT max(reported_date) FROM rates), INTERVAL 1 DAY))::DATE
            AS calendar_date
    FROM rates
    GROUP BY currency
)
SELECT days.*, fx_rate, reported_date AS rate_date, calendar_date - reported_date AS age_days
FROM days
ASOF JOIN rates ON rates.currency = days.currency AND calendar_date >= reported_date
