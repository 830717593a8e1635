-- needs: vaccination_extract
-- Rows of cumulative_vaccine_doses_administered_per_hundred binned by the scale 0, 50, 100, 150, 200, 250, 300, then one
-- padding row per observed day and observed bin.
WITH filled AS (
    SELECT *, row_number() OVER (PARTITION BY Country_code ORDER BY date, cumulative_vaccine_doses_administered_per_hundred NULLS FIRST) AS i FROM vaccination_extract
),
known AS (
    SELECT *,
           max(CASE WHEN cumulative_vaccine_doses_administered_per_hundred IS NOT NULL THEN i END) OVER (PARTITION BY Country_code ORDER BY i
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS i0,
           min(CASE WHEN cumulative_vaccine_doses_administered_per_hundred IS NOT NULL THEN i END) OVER (PARTITION BY Country_code ORDER BY i
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS i1
    FROM filled
),
vals AS (
    SELECT k.date, k.Country_code, k.Country_name,
           CASE WHEN k.cumulative_vaccine_doses_administered_per_hundred IS NOT NULL OR k.Country_code IS NULL THEN k.cumulative_vaccine_doses_administered_per_hundred
                WHEN k.i0 IS NULL THEN NULL
                WHEN k.i1 IS NULL THEN a.cumulative_vaccine_doses_administered_per_hundred
                ELSE a.cumulative_vaccine_doses_administered_per_hundred + (b.cumulative_vaccine_doses_administered_per_hundred - a.cumulative_vaccine_doses_administered_per_hundred) * (k.i - k.i0) / (k.i1 - k.i0) END AS v
    FROM known k
    LEFT JOIN filled a ON a.Country_code = k.Country_code AND a.i = k.i0
    LEFT JOIN filled b ON b.Country_code = k.Country_code AND b.i = k.i1
),
binned AS (
    SELECT strftime(date, '%Y-%m-%d') AS date, Country_code, Country_name, v AS cumulative_vaccine_doses_administered_per_hundred,
       CASE WHEN v IS NULL THEN 'missing data'
         WHEN v >= 0.0 AND v < 50.0 THEN '0-50'
         WHEN v >= 50.0 AND v < 100.0 THEN '50-100'
         WHEN v >= 100.0 AND v < 150.0 THEN '100-150'
         WHEN v >= 150.0 AND v < 200.0 THEN '150-200'
         WHEN v >= 200.0 AND v < 250.0 THEN '200-250'
         WHEN v >= 250.0 AND v < 300.0 THEN '250-300'
         WHEN v < 0.0 THEN '<0'
         ELSE '300+' END AS category
    FROM vals
)
SELECT * FROM binned
UNION ALL
SELECT d.date, NULL, NULL, NULL, c.category
FROM (SELECT DISTINCT date FROM binned) d, (SELECT DISTINCT category FROM binned) c
