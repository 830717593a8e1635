-- Ten sub-national locations with the most doses per country over distinct rows, ties kept.
WITH totals AS (
    SELECT location_key, split_part(location_key, '_', 1) AS country,
           CAST(sum(new_vaccine_doses_administered) AS BIGINT) AS total_doses
    FROM (SELECT DISTINCT * FROM vaccination_daily WHERE strpos(location_key, '_') > 0)
    GROUP BY 1, 2 HAVING count(new_vaccine_doses_administered) > 0
)
SELECT * FROM (
    SELECT country, location_key, total_doses,
           CAST(rank() OVER (PARTITION BY country ORDER BY total_doses DESC) AS INTEGER) AS rank
    FROM totals)
WHERE rank <= 10
