-- Weekly cases and deaths relative to the day on which a country raised a policy level.
WITH levels AS (
    SELECT CountryCode, strptime(CAST(Date AS VARCHAR), '%Y%m%d')::DATE AS day, indicator, max(level) AS level
    FROM (UNPIVOT policy_daily ON C1M_School_closing, C2M_Workplace_closing, C6M_Stay_at_home_requirements,
                                  H6M_Facial_Coverings, H7_Vaccination_policy, E1_Income_support
          INTO NAME indicator VALUE level)
    WHERE Jurisdiction = 'NAT_TOTAL' GROUP BY ALL
),
steps AS (
    SELECT a.CountryCode, a.day, a.indicator
    FROM levels a JOIN levels b ON b.CountryCode = a.CountryCode AND b.indicator = a.indicator AND b.day = a.day - 1
    WHERE a.level > b.level
),
daily AS (
    SELECT c.alpha_3 AS code, Date_reported AS day,
           max(New_cases) FILTER (New_cases >= 0) AS cases, max(New_deaths) FILTER (New_deaths >= 0) AS deaths
    FROM who_daily w JOIN country_codes c ON c.alpha_2 = w.Country_code GROUP BY ALL
),
weekly AS (
    SELECT g.code, g.day, CASE WHEN count(cases) >= 6 THEN sum(cases) END AS cases,
           CASE WHEN count(deaths) >= 6 THEN sum(deaths) END AS deaths
    FROM (SELECT code, CAST(unnest(generate_series(min(day), max(day) + 1, INTERVAL 1 DAY)) AS DATE) AS day
          FROM daily GROUP BY code) g
    JOIN daily d ON d.code = g.code AND d.day BETWEEN g.day - 6 AND g.day
    GROUP BY ALL
),
ratios AS (
    SELECT s.indicator, b.day - a.day AS offset_days, CASE WHEN a.cases > 0 THEN b.cases / a.cases END AS cases,
           CASE WHEN a.deaths > 0 THEN b.deaths / a.deaths END AS deaths
    FROM steps s JOIN weekly a ON a.code = s.CountryCode AND a.day = s.day
    JOIN weekly b ON b.code = a.code AND b.day - a.day BETWEEN -14 AND 42
)
SELECT indicator, CAST(offset_days AS INT) AS offset_days, count(cases) AS case_steps, median(cases) AS cases_ratio,
       count(deaths) AS death_steps, median(deaths) AS deaths_ratio
FROM ratios GROUP BY ALL HAVING count(cases) > 0
