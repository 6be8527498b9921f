-- The last quote per base, currency and day.
SELECT *, md5(base_currency || '-' || quote_currency || '-' || reported_date) AS fx_rate_id
FROM quotes
QUALIFY row_number() OVER (
    PARTITION BY base_currency, quote_currency, reported_date ORDER BY uploaded_at DESC, object_key DESC
) = 1
