-- needs: cases_fact
-- The nine dashboard columns of every cases fact row.
SELECT Date_reported, Country_code, Country_name, New_cases_per_million, Cumulative_cases_per_million,
       New_deaths_per_million, Cumulative_deaths_per_million, Weekly_pct_growth_cases, Weekly_pct_growth_deaths
FROM cases_fact
