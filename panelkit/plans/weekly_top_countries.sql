-- needs: cases_fact
-- Ten highest weekly sums of new cases per million per week, ties kept.
WITH weekly AS (
    SELECT CAST(date_trunc('week', Date_reported) AS DATE) AS week_start, Country_code,
           sum(New_cases_per_million) AS value
    FROM (SELECT DISTINCT * FROM cases_fact WHERE Country_code IS NOT NULL)
    GROUP BY 1, 2 HAVING count(New_cases_per_million) > 0
)
SELECT * FROM (
    SELECT week_start, Country_code, value,
           CAST(rank() OVER (PARTITION BY week_start ORDER BY value DESC) AS INTEGER) AS rank
    FROM weekly)
WHERE rank <= 10
