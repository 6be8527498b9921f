-- The dollar quotes that aren't positive, or lie beyond half or twice the median of the 30 rates before their day.
WITH dollar_quotes AS (FROM quotes WHERE base_currency = 'USD'),
history AS (
    SELECT quote_currency, days.reported_date, fx_rate::DECIMAL(20, 9) AS earlier_rate
    FROM (SELECT DISTINCT quote_currency, reported_date FROM dollar_quotes) AS days
    JOIN rates ON currency = quote_currency AND rates.reported_date < days.reported_date
    QUALIFY row_number() OVER (PARTITION BY quote_currency, days.reported_date ORDER BY rates.reported_date DESC) <= 30
),
medians AS (
    SELECT quote_currency, reported_date, median(earlier_rate) AS middle FROM history GROUP BY ALL HAVING count(*) >= 3
)
SELECT
    object_key,
    quote_currency,
    reported_date,
    fx_rate,
    middle::DOUBLE AS reference_rate,
    CASE
        WHEN fx_rate <= 0 THEN 'not_positive'
        WHEN fx_rate * 2 < middle THEN 'too_low'
        WHEN fx_rate > middle * 2 THEN 'too_high'
    END AS reason
FROM dollar_quotes
LEFT JOIN medians USING (quote_currency, reported_date)
WHERE reason IS NOT NULL
