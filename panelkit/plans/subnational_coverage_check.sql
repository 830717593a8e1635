-- National against region doses per country and day, where both kinds of rows exist.
WITH rows AS (
    SELECT DISTINCT * FROM vaccination_daily WHERE location_key IS NOT NULL
),
tagged AS (
    SELECT *, split_part(location_key, '_', 1) AS country,
           length(location_key) - length(replace(location_key, '_', '')) AS lvl
    FROM rows
)
SELECT country, date,
       CAST(sum(CASE WHEN lvl = 0 THEN new_vaccine_doses_administered END) AS BIGINT) AS national_doses,
       CAST(sum(CASE WHEN lvl = 1 THEN new_vaccine_doses_administered END) AS BIGINT) AS region_doses,
       count(DISTINCT CASE WHEN lvl = 1 AND new_vaccine_doses_administered IS NOT NULL THEN location_key END)
           AS regions_reporting,
       CAST(sum(CASE WHEN lvl = 0 THEN new_vaccine_doses_administered END)
            - sum(CASE WHEN lvl = 1 THEN new_vaccine_doses_administered END) AS BIGINT) AS difference
FROM tagged
GROUP BY 1, 2
HAVING bool_or(lvl = 0) AND bool_or(lvl = 1)
