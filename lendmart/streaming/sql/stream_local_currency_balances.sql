-- Reads standing_document_records as standing_records.
SELECT * EXCLUDE (end_of_period) FROM local_currency_balances
