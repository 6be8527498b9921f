-- The last typed delivery per portfolio, loan and snapshot.
SELECT *
FROM deliveries
QUALIFY row_number() OVER (
    PARTITION BY source_system, loan_number, snapshot_date ORDER BY uploaded_at DESC, record_id DESC
) = 1
