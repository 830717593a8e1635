-- needs: vaccination_extract
-- Rows of new_vaccine_doses_administered_per_hundred binned by the scale 0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1, then one
-- padding row per observed day and observed bin.
WITH vals AS (SELECT date, Country_code, Country_name, new_vaccine_doses_administered_per_hundred AS v FROM vaccination_extract),
binned AS (
    SELECT strftime(date, '%Y-%m-%d') AS date, Country_code, Country_name, v AS new_vaccine_doses_administered_per_hundred,
       CASE WHEN v IS NULL THEN 'missing data'
         WHEN v >= 0.0 AND v < 0.1 THEN '0-0.1'
         WHEN v >= 0.1 AND v < 0.2 THEN '0.1-0.2'
         WHEN v >= 0.2 AND v < 0.3 THEN '0.2-0.3'
         WHEN v >= 0.3 AND v < 0.4 THEN '0.3-0.4'
         WHEN v >= 0.4 AND v < 0.5 THEN '0.4-0.5'
         WHEN v >= 0.5 AND v < 0.6 THEN '0.5-0.6'
         WHEN v >= 0.6 AND v < 0.7 THEN '0.6-0.7'
         WHEN v >= 0.7 AND v < 0.8 THEN '0.7-0.8'
         WHEN v >= 0.8 AND v < 0.9 THEN '0.8-0.9'
         WHEN v >= 0.9 AND v < 1.0 THEN '0.9-1'
         WHEN v < 0.0 THEN '<0'
         ELSE '1+' END AS category
    FROM vals
)
SELECT * FROM binned
UNION ALL
SELECT d.date, NULL, NULL, NULL, c.category
FROM (SELECT DISTINCT date FROM binned) d, (SELECT DISTINCT category FROM binned) c
