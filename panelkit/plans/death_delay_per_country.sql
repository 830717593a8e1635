-- Weekly deaths set against the weekly cases of up to 42 days before; the delay with the closest correlation.
WITH daily AS (
    SELECT Country_code, Date_reported AS day,
           max(New_cases) FILTER (New_cases >= 0) AS cases, max(New_deaths) FILTER (New_deaths >= 0) AS deaths
    FROM who_daily WHERE Country_code IS NOT NULL
    GROUP BY ALL
),
weekly AS (
    SELECT Country_code, day, CASE WHEN count(cases) OVER w = 7 THEN sum(cases) OVER w END AS c,
           CASE WHEN count(deaths) OVER w = 7 THEN sum(deaths) OVER w END AS d
    FROM daily
    WINDOW w AS (PARTITION BY Country_code ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
),
delays AS (
    SELECT a.Country_code, b.day - a.day AS delay_days, corr(CAST(a.c AS DOUBLE), CAST(b.d AS DOUBLE)) AS correlation,
           count(*) AS pairs, sum(b.d) / sum(a.c) AS fatality
    FROM weekly a JOIN weekly b ON b.Country_code = a.Country_code AND b.day - a.day BETWEEN 0 AND 42
    WHERE a.c IS NOT NULL AND b.d IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 100 AND min(a.c) < max(a.c) AND min(b.d) < max(b.d)
)
SELECT Country_code, CAST(delay_days AS INT) AS delay_days, correlation, pairs, fatality
FROM delays
QUALIFY row_number() OVER (PARTITION BY Country_code ORDER BY round(correlation, 12) DESC, delay_days) = 1
