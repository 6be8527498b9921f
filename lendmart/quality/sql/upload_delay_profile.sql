-- The records per portfolio and days from snapshot to upload.
SELECT DISTINCT
    source_system,
    uploaded_at - snapshot_date AS delay_days,
    count(*) OVER (PARTITION BY source_system, delay_days) AS record_count,
    cume_dist() OVER (PARTITION BY source_system ORDER BY delay_days) AS arrived_share
FROM deliveries
