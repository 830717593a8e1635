-- needs: cases_fact, vaccination_fact, policy_fact, location_dim
-- Cases fact left-joined to vaccinations, national policy, location and the 2019-2023 calendar.
WITH cal AS (
    SELECT CAST(d AS DATE) AS Date, CAST(week(d) AS INTEGER) AS Week, CAST(month(d) AS INTEGER) AS Month,
           CAST(year(d) AS INTEGER) AS Year
    FROM (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS d)
)
SELECT c.Date_reported, c.Country_code, c.Country_name, c.New_cases, c.New_deaths, c.Weekly_cases_per_million,
       v.new_vaccine_doses_administered, v.cumulative_vaccine_doses_administered_per_hundred,
       p.StringencyIndex_Average, l.region, l.sub_region, t.Week, t.Month, t.Year
FROM cases_fact c
LEFT JOIN vaccination_fact v ON v.Country_code = c.Country_code AND v.date = c.Date_reported
LEFT JOIN (SELECT * FROM policy_fact WHERE Jurisdiction = 'NAT_TOTAL') p
       ON p.CountryCode = c.Country_code AND p.Date = c.Date_reported
LEFT JOIN location_dim l ON l.alpha_3 = c.Country_code
LEFT JOIN cal t ON t.Date = c.Date_reported
