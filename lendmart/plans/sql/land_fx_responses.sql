-- What becomes of each response of the rate provider.
WITH stamped AS (
    SELECT
        *,
        CASE WHEN http_status = 200 AND json_valid(body) THEN date_trunc('second', fetched_at) END AS uploaded_at
    FROM fx_responses
)
SELECT
    request_id,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN uploaded_at IS NULL THEN 'bad_body'
        WHEN row_number() OVER (PARTITION BY uploaded_at ORDER BY fetched_at DESC, request_id DESC) = 1 THEN 'landed'
        ELSE 'overwritten'
    END AS status,
    uploaded_at,
    strftime(uploaded_at, 'fx-rates/%Y-%m-%d/fx_rates_%Y-%m-%d_%H-%M-%S.json') AS object_key
FROM stamped
