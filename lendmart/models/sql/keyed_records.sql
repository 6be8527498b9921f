-- The standing records with their surrogate keys, and whether they are loans rather than guarantees or grants.
SELECT
    *,
    '_dbt_utils_surrogate_key_null_' AS null_token,
    md5(coalesce(loan_number, null_token) || '-' || snapshot_date) AS loan_snapshot_id,
    md5(coalesce(loan_number, null_token)) AS loan_id,
    md5(coalesce(borrower, null_token) || '-' || coalesce(country_code, null_token)) AS borrower_id,
    md5(coalesce(country_code, null_token)) AS country_id,
    CASE source_system
        WHEN 'IBRD' THEN loan_type NOT IN ('GURB', 'GURF')
        WHEN 'IDA' THEN loan_type NOT IN ('IDAB', 'IDAG', 'IDAD', 'IDAH', 'IDAE')
    END IS TRUE AS is_loan
FROM standing_records
