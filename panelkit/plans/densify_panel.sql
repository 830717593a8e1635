-- National vaccination rows (first eight columns) on every day from 2020-12-02 to the latest day.
WITH kept AS (
    SELECT date, location_key, new_persons_vaccinated, cumulative_persons_vaccinated,
           new_persons_fully_vaccinated, cumulative_persons_fully_vaccinated,
           new_vaccine_doses_administered, cumulative_vaccine_doses_administered
    FROM vaccination_daily WHERE location_key IS NOT NULL AND strpos(location_key, '_') = 0
),
grid AS (
    SELECT location_key,
           CAST(unnest(generate_series(DATE '2020-12-02', (SELECT max(date) FROM kept), INTERVAL 1 DAY)) AS DATE) AS date
    FROM (SELECT DISTINCT location_key FROM kept)
)
SELECT g.date, g.location_key, k.new_persons_vaccinated, k.cumulative_persons_vaccinated,
       k.new_persons_fully_vaccinated, k.cumulative_persons_fully_vaccinated,
       k.new_vaccine_doses_administered, k.cumulative_vaccine_doses_administered
FROM grid g LEFT JOIN kept k ON k.location_key = g.location_key AND k.date = g.date
