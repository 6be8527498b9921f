-- The gates of a warehouse's first build, if it tolerates a failed share of 5 %.
-- Reads standing_document_records as standing_records.
WITH counted(place, gate, tolerated_share, checked_count, failed_count) AS (
    SELECT 1, 'freshness', 1, count(*), count(*) FILTER (status = 'warn') FROM source_freshness
    UNION ALL
    SELECT 2, 'loans', 0.05, coalesce(sum(checked_count), 0), coalesce(sum(failed_count), 0) FROM raw_loan_expectations
    UNION ALL
    SELECT 3, 'rates', 0.05, (SELECT count(fx_rate) FROM quotes WHERE base_currency = 'USD'), count(*)
    FROM raw_fx_bounds_check
    UNION ALL
    SELECT 4, 'keys', 0, count(*), count(*) FILTER (status = 'fail') FROM mart_key_checks
),
judged AS (
    SELECT *, min(place) FILTER (failed_count > tolerated_share * checked_count) OVER () AS blocked_at FROM counted
)
SELECT
    1 AS run,
    gate,
    if(place > blocked_at, NULL, checked_count)::BIGINT AS checked_count,
    if(place > blocked_at, NULL, failed_count)::BIGINT AS failed_count,
    CASE
        WHEN place > blocked_at THEN 'skipped'
        WHEN place = blocked_at THEN 'block'
        ELSE if(failed_count > 0, 'warn', 'pass')
    END AS status,
    if(blocked_at IS NULL, (SELECT count(*) FROM fact_loan_balances), NULL) AS published_rows
FROM judged
