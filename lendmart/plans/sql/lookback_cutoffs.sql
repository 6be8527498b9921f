-- Per portfolio, the last upload day that an incremental load no longer takes.
SELECT source_system, max(uploaded_at) - 30 AS cutoff FROM standing_deliveries GROUP BY ALL
