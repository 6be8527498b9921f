-- The standing positive dollar quotes, each with its currency's previous one.
SELECT
    quote_currency AS currency,
    reported_date,
    fx_rate,
    lag(reported_date) OVER days AS previous_date,
    lag(fx_rate) OVER days AS previous_rate,
    ln(fx_rate::DOUBLE / previous_rate::DOUBLE) AS move
FROM standing_quotes
WHERE base_currency = 'USD' AND fx_rate > 0
WINDOW days AS (PARTITION BY quote_currency ORDER BY reported_date)
