-- needs: cases_extract
-- Rows of Weekly_pct_growth_cases binned by the scale -200%, -100%, -50%, -20%, 0%, 20%, 50%, 50%, 100%, 200%, then one
-- padding row per observed day and observed bin.
WITH vals AS (SELECT Date_reported, Country_code, Country_name, Weekly_pct_growth_cases AS v FROM cases_extract),
binned AS (
    SELECT strftime(Date_reported, '%Y-%m-%d') AS Date_reported, Country_code, Country_name, v AS Weekly_pct_growth_cases,
       CASE WHEN v IS NULL THEN 'missing data'
         WHEN v >= -200.0 AND v < -100.0 THEN '-200%--100%'
         WHEN v >= -100.0 AND v < -50.0 THEN '-100%--50%'
         WHEN v >= -50.0 AND v < -20.0 THEN '-50%--20%'
         WHEN v >= -20.0 AND v < 0.0 THEN '-20%-0%'
         WHEN v >= 0.0 AND v < 20.0 THEN '0%-20%'
         WHEN v >= 20.0 AND v < 50.0 THEN '20%-50%'
         WHEN v >= 50.0 AND v < 100.0 THEN '50%-100%'
         WHEN v >= 100.0 AND v < 200.0 THEN '100%-200%'
         WHEN v < -200.0 THEN '<-200%'
         ELSE '200%+' END AS category
    FROM vals
)
SELECT * FROM binned
UNION ALL
SELECT d.Date_reported, NULL, NULL, NULL, c.category
FROM (SELECT DISTINCT Date_reported FROM binned) d, (SELECT DISTINCT category FROM binned) c
