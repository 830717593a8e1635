-- needs: cases_extract
-- Rows of Cumulative_cases_per_million binned by the scale 0, 100, 300, 1000, 3000, 10000, 30000, 100000, 300000, 1000000, then one
-- padding row per observed day and observed bin.
WITH vals AS (SELECT Date_reported, Country_code, Country_name, Cumulative_cases_per_million AS v FROM cases_extract),
binned AS (
    SELECT strftime(Date_reported, '%Y-%m-%d') AS Date_reported, Country_code, Country_name, v AS Cumulative_cases_per_million,
       CASE WHEN v IS NULL THEN 'missing data'
         WHEN v >= 0.0 AND v < 100.0 THEN '0-100'
         WHEN v >= 100.0 AND v < 300.0 THEN '100-300'
         WHEN v >= 300.0 AND v < 1000.0 THEN '300-1000'
         WHEN v >= 1000.0 AND v < 3000.0 THEN '1000-3000'
         WHEN v >= 3000.0 AND v < 10000.0 THEN '3000-10000'
         WHEN v >= 10000.0 AND v < 30000.0 THEN '10000-30000'
         WHEN v >= 30000.0 AND v < 100000.0 THEN '30000-100000'
         WHEN v >= 100000.0 AND v < 300000.0 THEN '100000-300000'
         WHEN v >= 300000.0 AND v < 1000000.0 THEN '300000-1000000'
         WHEN v < 0.0 THEN '<0'
         ELSE '1000000+' END AS category
    FROM vals
)
SELECT * FROM binned
UNION ALL
SELECT d.Date_reported, NULL, NULL, NULL, c.category
FROM (SELECT DISTINCT Date_reported FROM binned) d, (SELECT DISTINCT category FROM binned) c
