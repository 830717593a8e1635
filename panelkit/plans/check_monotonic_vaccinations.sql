-- Cumulative vaccination figures below the key's value on its latest earlier day with a value.
WITH long AS (
    SELECT DISTINCT location_key, date, measure, value
    FROM (SELECT location_key, date, 'cumulative_persons_vaccinated' AS measure, cumulative_persons_vaccinated AS value FROM vaccination_daily
          UNION ALL SELECT location_key, date, 'cumulative_persons_fully_vaccinated', cumulative_persons_fully_vaccinated FROM vaccination_daily
          UNION ALL SELECT location_key, date, 'cumulative_vaccine_doses_administered', cumulative_vaccine_doses_administered FROM vaccination_daily)
    WHERE location_key IS NOT NULL AND value IS NOT NULL
),
daily AS (
    SELECT location_key, measure, date, max(value) AS day_max FROM long GROUP BY ALL
),
prev AS (
    SELECT *, lag(day_max) OVER (PARTITION BY location_key, measure ORDER BY date) AS previous_value FROM daily
)
SELECT l.location_key, l.date, l.measure, l.value, p.previous_value
FROM long l JOIN prev p USING (location_key, measure, date)
WHERE l.value < p.previous_value
