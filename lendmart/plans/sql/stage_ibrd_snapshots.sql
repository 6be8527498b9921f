-- Reads standing_document_records as standing_records.
SELECT * FROM ibrd_snapshots
