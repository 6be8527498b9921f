-- The files that are read as rate documents.
SELECT * FROM landed_files WHERE origin = 'fx_documents'
