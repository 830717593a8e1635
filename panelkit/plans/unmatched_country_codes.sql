-- Feed codes unknown to the country list, with the rows using each.
SELECT 'who_daily' AS source, Country_code AS code, count(*) AS rows FROM who_daily
WHERE Country_code IS NOT NULL AND Country_code NOT IN (SELECT alpha_2 FROM country_codes) GROUP BY Country_code
UNION ALL
SELECT 'vaccination_daily', split_part(location_key, '_', 1), count(*) FROM vaccination_daily
WHERE location_key IS NOT NULL AND split_part(location_key, '_', 1) NOT IN (SELECT alpha_2 FROM country_codes)
GROUP BY split_part(location_key, '_', 1)
UNION ALL
SELECT 'policy_daily', CountryCode, count(*) FROM policy_daily
WHERE CountryCode IS NOT NULL AND CountryCode NOT IN (SELECT alpha_3 FROM country_codes) GROUP BY CountryCode
