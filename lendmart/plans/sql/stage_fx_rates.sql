-- The staged exchange rates.
SELECT fx_rate_id, uploaded_at, base_currency, quote_currency, fx_rate, reported_at, reported_date
FROM standing_quotes
