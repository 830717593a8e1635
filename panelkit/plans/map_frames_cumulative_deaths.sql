-- needs: cases_extract
-- Rows of Cumulative_deaths_per_million binned by the scale 0, 10, 1000, 2000, 3000, 4000, 5000, then one
-- padding row per observed day and observed bin.
WITH vals AS (SELECT Date_reported, Country_code, Country_name, Cumulative_deaths_per_million AS v FROM cases_extract),
binned AS (
    SELECT strftime(Date_reported, '%Y-%m-%d') AS Date_reported, Country_code, Country_name, v AS Cumulative_deaths_per_million,
       CASE WHEN v IS NULL THEN 'missing data'
         WHEN v >= 0.0 AND v < 10.0 THEN '0-10'
         WHEN v >= 10.0 AND v < 1000.0 THEN '10-1000'
         WHEN v >= 1000.0 AND v < 2000.0 THEN '1000-2000'
         WHEN v >= 2000.0 AND v < 3000.0 THEN '2000-3000'
         WHEN v >= 3000.0 AND v < 4000.0 THEN '3000-4000'
         WHEN v >= 4000.0 AND v < 5000.0 THEN '4000-5000'
         WHEN v < 0.0 THEN '<0'
         ELSE '5000+' END AS category
    FROM vals
)
SELECT * FROM binned
UNION ALL
SELECT d.Date_reported, NULL, NULL, NULL, c.category
FROM (SELECT DISTINCT Date_reported FROM binned) d, (SELECT DISTINCT category FROM binned) c
