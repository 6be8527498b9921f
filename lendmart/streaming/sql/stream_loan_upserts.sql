-- Reads standing_document_records as standing_records.
SELECT
    source_system, loan_snapshot_id, loan_number, snapshot_date, uploaded_at, object_key, end_of_period, loan_status,
    loan_type, borrower, country_code, disbursed_amount_usd, borrowers_obligation_usd
FROM keyed_records
