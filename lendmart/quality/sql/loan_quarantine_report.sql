-- The unsound statement documents, and the unreadable values of the sound ones.
SELECT object_key, record_index, field, reason, raw_value FROM statement_values WHERE reason IS NOT NULL
UNION ALL
SELECT object_key, NULL, NULL, defect, NULL FROM statement_documents WHERE defect IS NOT NULL
