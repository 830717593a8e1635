-- needs: cases_extract
-- Rows of Weekly_pct_growth_deaths binned by the scale -50%, -25%, -10%, 0%, 10%, 25%, 50%, 100%, then one
-- padding row per observed day and observed bin.
WITH vals AS (SELECT Date_reported, Country_code, Country_name, Weekly_pct_growth_deaths AS v FROM cases_extract),
binned AS (
    SELECT strftime(Date_reported, '%Y-%m-%d') AS Date_reported, Country_code, Country_name, v AS Weekly_pct_growth_deaths,
       CASE WHEN v IS NULL THEN 'missing data'
         WHEN v >= -50.0 AND v < -25.0 THEN '-50%--25%'
         WHEN v >= -25.0 AND v < -10.0 THEN '-25%--10%'
         WHEN v >= -10.0 AND v < 0.0 THEN '-10%-0%'
         WHEN v >= 0.0 AND v < 10.0 THEN '0%-10%'
         WHEN v >= 10.0 AND v < 25.0 THEN '10%-25%'
         WHEN v >= 25.0 AND v < 50.0 THEN '25%-50%'
         WHEN v >= 50.0 AND v < 100.0 THEN '50%-100%'
         WHEN v < -50.0 THEN '<-50%'
         ELSE '100%+' END AS category
    FROM vals
)
SELECT * FROM binned
UNION ALL
SELECT d.Date_reported, NULL, NULL, NULL, c.category
FROM (SELECT DISTINCT Date_reported FROM binned) d, (SELECT DISTINCT category FROM binned) c
