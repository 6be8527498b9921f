-- One row per base, currency and day.
SELECT fx_rate_id, reported_date, base_currency, quote_currency, fx_rate FROM standing_quotes
