-- The calendar.
SELECT
    day::DATE AS calendar_date,
    year(day) AS year,
    quarter(day) AS quarter,
    month(day) AS month,
    monthname(day) AS month_name,
    weekofyear(day) AS week_of_year,
    dayofweek(day) AS day_of_week,
    dayname(day) AS day_name,
    isodow(day) > 5 AS is_weekend,
    date_trunc('week', day)::DATE AS week_start_date,
    week_start_date + 6 AS week_end_date,
    date_trunc('month', day)::DATE AS month_start_date,
    last_day(day) AS month_end_date,
    date_trunc('quarter', day)::DATE AS quarter_start_date,
    last_day(quarter_start_date + INTERVAL 2 MONTH) AS quarter_end_date
FROM generate_series(DATE '2016-01-01', DATE '2036-12-31', INTERVAL 1 DAY) AS days(day)
