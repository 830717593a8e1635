-- needs: cases_fact, location_dim, population_dim
-- New_cases of the cases_fact summed per region and month and per region and year; the rate uses the
-- summed population of the countries in each group for the group's year.
WITH base AS (
    SELECT f.Country_code, CAST(year(f.Date_reported) AS INTEGER) AS year, CAST(month(f.Date_reported) AS INTEGER) AS month,
           f.New_cases AS x, l.region
    FROM cases_fact f LEFT JOIN location_dim l ON l.alpha_3 = f.Country_code
    WHERE f.Country_code IS NOT NULL
),
per_country AS (
    SELECT 'month' AS level, region, year, month, Country_code, sum(x) AS total FROM base GROUP BY ALL
    UNION ALL
    SELECT 'year', region, year, CAST(NULL AS INTEGER), Country_code, sum(x) FROM base GROUP BY 1, 2, 3, 5
),
grouped AS (
    SELECT pc.level, pc.region, pc.year, pc.month, CAST(sum(pc.total) AS BIGINT) AS total, count(*) AS countries,
           sum(p.population) AS population
    FROM per_country pc LEFT JOIN population_dim p ON p.Country = pc.Country_code AND p.Year = pc.year
    GROUP BY 1, 2, 3, 4
)
SELECT *, CASE WHEN population <> 0 THEN round_even(total / (population / 1e6) * 1000, 0) / 1000 END AS cases_per_million
FROM grouped
