-- needs: cases_extract
-- Cases extract rows numbered by code (nulls last), then day; ties by name and rate, nulls first.
SELECT row_number() OVER (ORDER BY Country_code ASC NULLS LAST, Date_reported, Country_name NULLS FIRST,
                          New_cases_per_million NULLS FIRST) AS position,
       Country_code, Date_reported, Country_name, New_cases_per_million
FROM cases_extract
