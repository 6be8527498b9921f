-- The rates that landed before the cut-over, overwritten and extended by the uploads within the lookback.
WITH first_run AS (
    SELECT *, 1 AS run
    FROM quotes
    WHERE object_key IN (SELECT object_key FROM fx_documents WHERE landed_at < TIMESTAMP '2025-01-01')
),
second_run AS (
    SELECT *, 2 AS run
    FROM quotes
    WHERE coalesce(uploaded_at > (SELECT max(uploaded_at) - INTERVAL 72 HOUR FROM first_run), true)
)
SELECT
    md5(base_currency || '-' || quote_currency || '-' || reported_date) AS fx_rate_id,
    uploaded_at, base_currency, quote_currency, fx_rate, reported_at, reported_date
FROM (FROM first_run UNION ALL FROM second_run)
QUALIFY row_number() OVER (PARTITION BY fx_rate_id ORDER BY run DESC, uploaded_at DESC, object_key DESC) = 1
