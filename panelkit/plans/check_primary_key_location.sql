-- Alpha-2 and alpha-3 codes held by more than one row of the country list.
SELECT 'alpha_2' AS "column", alpha_2 AS code, count(*) AS rows FROM country_codes GROUP BY alpha_2 HAVING count(*) > 1
UNION ALL
SELECT 'alpha_3', alpha_3, count(*) FROM country_codes GROUP BY alpha_3 HAVING count(*) > 1
