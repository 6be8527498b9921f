-- The files that are read as statements.
SELECT * FROM landed_files WHERE origin = 'loan_documents'
