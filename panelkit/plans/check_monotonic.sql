-- Cumulative cases or deaths below the code's value on its latest earlier day with a value.
WITH long AS (
    SELECT DISTINCT Country_code, Date_reported, measure, value
    FROM (SELECT Country_code, Date_reported, 'Cumulative_cases' AS measure, Cumulative_cases AS value FROM who_daily
          UNION ALL
          SELECT Country_code, Date_reported, 'Cumulative_deaths', Cumulative_deaths FROM who_daily)
    WHERE Country_code IS NOT NULL AND value IS NOT NULL
),
daily AS (
    SELECT Country_code, measure, Date_reported, max(value) AS day_max FROM long GROUP BY ALL
),
prev AS (
    SELECT *, lag(day_max) OVER (PARTITION BY Country_code, measure ORDER BY Date_reported) AS previous_value
    FROM daily
)
SELECT l.Country_code, l.Date_reported, l.measure, l.value, p.previous_value
FROM long l JOIN prev p USING (Country_code, measure, Date_reported)
WHERE l.value < p.previous_value
