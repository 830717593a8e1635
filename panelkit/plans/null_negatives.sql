-- Case reports with negative daily values set to null.
SELECT Date_reported, Country_code, Country, WHO_region,
       CASE WHEN New_cases >= 0 THEN New_cases END AS New_cases, Cumulative_cases,
       CASE WHEN New_deaths >= 0 THEN New_deaths END AS New_deaths, Cumulative_deaths
FROM who_daily
