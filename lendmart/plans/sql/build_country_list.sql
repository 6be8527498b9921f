-- The registered entries of the country service, with their currencies.
WITH entries AS (
    SELECT unnest(CASE WHEN json_valid(body) THEN body END -> '$[1][*]') AS entry FROM country_pages
)
SELECT
    entry ->> '$.name' AS country,
    entry ->> '$.id' AS country_code,
    entry ->> '$.iso2Code' AS iso2_code,
    entry ->> '$.region.value' AS region,
    entry ->> '$.incomeLevel.value' AS income_group,
    entry ->> '$.lendingType.value' AS lending_type,
    if(region = 'Aggregates', NULL, coalesce(overrides.currency, iso_currencies.alpha_3)) AS currency
FROM entries
JOIN iso_countries ON upper(entry ->> '$.iso2Code') = alpha_2
LEFT JOIN currency_overrides AS overrides ON (entry ->> '$.iso2Code') = overrides.iso2_code
LEFT JOIN iso_currencies USING (numeric_code)
