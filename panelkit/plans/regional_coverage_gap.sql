-- Shares of persons vaccinated among a country's regions on the Sunday of each week.
WITH known AS (
    SELECT v.location_key, date, max(cumulative_persons_vaccinated) AS persons, any_value(population) AS population
    FROM vaccination_daily v JOIN location_population l ON l.location_key = v.location_key
    WHERE population > 0 AND cumulative_persons_vaccinated IS NOT NULL
          AND length(v.location_key) - length(replace(v.location_key, '_', '')) = 1
    GROUP BY ALL
),
weeks AS (
    SELECT CAST(unnest(generate_series(date_trunc('week', min(date)), date_trunc('week', max(date)), INTERVAL 7 DAY)) AS DATE) AS week_start
    FROM vaccination_daily
),
held AS (
    SELECT split_part(k.location_key, '_', 1) AS country, w.week_start, k.persons, k.population
    FROM (SELECT location_key, week_start, week_start + 6 AS sunday FROM weeks, (SELECT DISTINCT location_key FROM known)) w
    ASOF JOIN known k ON k.location_key = w.location_key AND k.date <= w.sunday
)
SELECT country, week_start, count(*) AS regions, min(100 * persons / population) AS lowest,
       max(100 * persons / population) AS highest, 100 * sum(persons) / sum(population) AS coverage
FROM held GROUP BY ALL
