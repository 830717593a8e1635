-- needs: cases_fact, gdp_growth_dim, population_dim
-- Yearly cases and deaths per country with that year's GDP growth and per-million rates.
WITH yearly AS (
    SELECT Country_code, CAST(year(Date_reported) AS INTEGER) AS Year,
           CAST(sum(New_cases) AS BIGINT) AS cases, CAST(sum(New_deaths) AS BIGINT) AS deaths
    FROM (SELECT DISTINCT Country_code, Date_reported, New_cases, Cumulative_cases, New_deaths, Cumulative_deaths
          FROM cases_fact WHERE Country_code IS NOT NULL) GROUP BY 1, 2
)
SELECT y.Country_code, y.Year, g.gdp_growth, y.cases, y.deaths, p.population,
       CASE WHEN p.population <> 0 THEN round_even(y.cases / (p.population / 1e6) * 1000, 0) / 1000 END AS cases_per_million,
       CASE WHEN p.population <> 0 THEN round_even(y.deaths / (p.population / 1e6) * 1000, 0) / 1000 END AS deaths_per_million
FROM yearly y
LEFT JOIN gdp_growth_dim g ON g.Country = y.Country_code AND g.Year = y.Year
LEFT JOIN population_dim p ON p.Country = y.Country_code AND p.Year = y.Year
