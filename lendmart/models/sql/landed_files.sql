-- Each file of both document tables once, with its feed and, if it is valid JSON, its content.
SELECT
    *,
    CASE
        WHEN starts_with(object_key, 'loan-snapshots/ibrd/') THEN 'ibrd'
        WHEN starts_with(object_key, 'loan-snapshots/ida/') THEN 'ida'
        WHEN starts_with(object_key, 'fx-rates/') THEN 'fx'
    END AS feed,
    CASE WHEN json_valid(jsontext) THEN jsontext END::JSON AS content
FROM (
    SELECT 'loan_documents' AS origin, object_key, landed_at, jsontext FROM loan_documents
    UNION
    SELECT 'fx_documents', object_key, landed_at, jsontext FROM fx_documents
)
