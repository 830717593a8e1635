-- Every location of the coarsest reporting level with its latest total of each day, summed by country.
WITH pop AS (
    SELECT economy AS code, CAST(right(yr, 4) AS INT) AS yr, population
    FROM (UNPIVOT population_wide ON YR2019, YR2020, YR2021, YR2022 INTO NAME yr VALUE population)
),
daily AS (
    SELECT split_part(location_key, '_', 1) AS country, length(location_key) - length(replace(location_key, '_', '')) AS level,
           location_key, date, max(cumulative_persons_vaccinated) AS persons,
           max(cumulative_persons_fully_vaccinated) AS fully, max(cumulative_vaccine_doses_administered) AS doses
    FROM vaccination_daily WHERE location_key IS NOT NULL GROUP BY ALL
),
used AS (
    SELECT * FROM daily
    WHERE (country, level) IN (SELECT (country, min(level)) FROM daily WHERE doses IS NOT NULL GROUP BY country)
),
days AS (
    SELECT CAST(unnest(generate_series(DATE '2020-12-02', max(date), INTERVAL 1 DAY)) AS DATE) AS day FROM vaccination_daily
),
filled AS (
    SELECT k.country, k.level, k.location_key, day, p.persons, f.fully, d.doses
    FROM (SELECT * FROM (SELECT DISTINCT country, level, location_key FROM used), days) k
    ASOF LEFT JOIN (SELECT * FROM used WHERE persons IS NOT NULL) p ON p.location_key = k.location_key AND p.date <= k.day
    ASOF LEFT JOIN (SELECT * FROM used WHERE fully IS NOT NULL) f ON f.location_key = k.location_key AND f.date <= k.day
    ASOF LEFT JOIN (SELECT * FROM used WHERE doses IS NOT NULL) d ON d.location_key = k.location_key AND d.date <= k.day
),
summed AS (
    SELECT country, day AS date, CAST(level AS INT) AS level, count(doses) AS locations, CAST(sum(persons) AS BIGINT) AS persons,
           CAST(sum(fully) AS BIGINT) AS fully, CAST(sum(doses) AS BIGINT) AS doses
    FROM filled GROUP BY ALL
)
SELECT country, date, c.alpha_3 AS Country_code, level, locations, persons AS cumulative_persons_vaccinated,
       fully AS cumulative_persons_fully_vaccinated, doses AS cumulative_vaccine_doses_administered,
       CASE WHEN population <> 0 THEN round_even(doses / (population / 100) * 1000, 0) / 1000 END AS doses_per_hundred
FROM summed LEFT JOIN country_codes c ON c.alpha_2 = country
LEFT JOIN pop ON pop.code = c.alpha_3 AND pop.yr = least(year(date), 2022)
