-- One row per borrower name and country.
SELECT DISTINCT * FROM dim_borrowers_per_snapshot
