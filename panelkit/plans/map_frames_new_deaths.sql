-- needs: cases_extract
-- Rows of New_deaths_per_million binned by the scale 0, 0.1, 0.2, 0.5, 1, 2, 5, 10, 20, 50, then one
-- padding row per observed day and observed bin.
WITH vals AS (SELECT Date_reported, Country_code, Country_name, New_deaths_per_million AS v FROM cases_extract),
binned AS (
    SELECT strftime(Date_reported, '%Y-%m-%d') AS Date_reported, Country_code, Country_name, v AS New_deaths_per_million,
       CASE WHEN v IS NULL THEN 'missing data'
         WHEN v >= 0.0 AND v < 0.1 THEN '0-0.1'
         WHEN v >= 0.1 AND v < 0.2 THEN '0.1-0.2'
         WHEN v >= 0.2 AND v < 0.5 THEN '0.2-0.5'
         WHEN v >= 0.5 AND v < 1.0 THEN '0.5-1'
         WHEN v >= 1.0 AND v < 2.0 THEN '1-2'
         WHEN v >= 2.0 AND v < 5.0 THEN '2-5'
         WHEN v >= 5.0 AND v < 10.0 THEN '5-10'
         WHEN v >= 10.0 AND v < 20.0 THEN '10-20'
         WHEN v >= 20.0 AND v < 50.0 THEN '20-50'
         WHEN v < 0.0 THEN '<0'
         ELSE '50+' END AS category
    FROM vals
)
SELECT * FROM binned
UNION ALL
SELECT d.Date_reported, NULL, NULL, NULL, c.category
FROM (SELECT DISTINCT Date_reported FROM binned) d, (SELECT DISTINCT category FROM binned) c
