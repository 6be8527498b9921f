-- The entries of the sound rate documents whose value is readable or null.
WITH keyed AS (SELECT *, unnest(json_keys(entries)) AS quote_currency FROM rate_documents)
SELECT
    object_key,
    uploaded_at,
    base_currency,
    quote_currency,
    entries ->> quote_currency AS written,
    try_cast(written AS DECIMAL(16, 8)) AS fx_rate,
    reported_at,
    reported_at::DATE AS reported_date
FROM keyed
WHERE written IS NULL
    OR (regexp_full_match(written, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AND fx_rate IS NOT NULL)
