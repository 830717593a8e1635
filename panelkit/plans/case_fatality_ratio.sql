-- Latest cumulative cases and deaths per code and their ratio.
WITH last AS (
    SELECT Country_code, max(Date_reported) AS last_date FROM who_daily WHERE Country_code IS NOT NULL GROUP BY 1
),
vals AS (
    SELECT l.Country_code, l.last_date, max(w.Cumulative_cases) AS cumulative_cases,
           max(w.Cumulative_deaths) AS cumulative_deaths
    FROM last l JOIN who_daily w ON w.Country_code = l.Country_code AND w.Date_reported = l.last_date
    GROUP BY 1, 2
)
SELECT Country_code, last_date, cumulative_cases, cumulative_deaths,
       CASE WHEN cumulative_cases > 0 THEN cumulative_deaths::DOUBLE / cumulative_cases END AS ratio
FROM vals
