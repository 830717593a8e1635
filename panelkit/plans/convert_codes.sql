-- Case reports with the alpha-2 code replaced by the alpha-3 code and canonical name.
SELECT w.Date_reported, w.Country, w.WHO_region, w.New_cases, w.Cumulative_cases, w.New_deaths,
       w.Cumulative_deaths, c.alpha_3 AS Country_code, c.name AS Country_name
FROM who_daily w LEFT JOIN country_codes c ON c.alpha_2 = w.Country_code
