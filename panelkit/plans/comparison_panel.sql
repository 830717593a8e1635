-- needs: cases_extract, vaccination_extract
-- ARV and NLV on every day of the cases extract's span, vaccination rows paired with case rows.
WITH days AS (
    SELECT CAST(unnest(generate_series((SELECT min(Date_reported) FROM cases_extract),
                                       (SELECT max(Date_reported) FROM cases_extract), INTERVAL 1 DAY)) AS DATE) AS date
),
grid AS (SELECT c.code AS Country_code, d.date FROM (VALUES ('ARV'), ('NLV')) c(code), days d)
SELECT g.Country_code, g.date, v.cumulative_vaccine_doses_administered_per_hundred,
       x.New_cases_per_million, x.New_deaths_per_million
FROM grid g
LEFT JOIN vaccination_extract v ON v.Country_code = g.Country_code AND v.date = g.date
LEFT JOIN cases_extract x ON x.Country_code = g.Country_code AND x.Date_reported = g.date
