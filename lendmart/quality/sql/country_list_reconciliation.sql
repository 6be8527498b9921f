-- The country list beside the list of economies.
SELECT
    coalesce(country_code, members.code) AS code,
    iso2_code,
    CASE WHEN members.code IS NULL THEN 'countries_only' WHEN iso2_code IS NULL THEN 'economies_only' ELSE 'both' END
        AS presence,
    if(presence = 'both', trim(country, ' ') IS DISTINCT FROM trim(economy, ' '), NULL) AS name_differs,
    if(presence = 'both', trim(countries.region, ' ') IS DISTINCT FROM trim(members.region, ' '), NULL)
        AS region_differs,
    if(presence = 'both', trim(countries.income_group, ' ') IS DISTINCT FROM trim(members.income_group, ' '), NULL)
        AS income_differs
FROM countries
FULL JOIN (FROM economies WHERE region IS NOT NULL) AS members ON country_code = members.code
