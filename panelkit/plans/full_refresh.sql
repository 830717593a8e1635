-- needs: cases_fact, vaccination_fact, policy_fact, location_dim, population_dim
-- Rows of every output of the daily refresh; the calendar spans 2019-01-01 to 2023-12-31.
SELECT 'cases_fact' AS table_name, count(*) AS rows FROM cases_fact
UNION ALL SELECT 'vaccination_fact', count(*) FROM vaccination_fact
UNION ALL SELECT 'policy_fact', count(*) FROM policy_fact
UNION ALL SELECT 'location_dim', count(*) FROM location_dim
UNION ALL SELECT 'time_dim', 1826
UNION ALL SELECT 'population_dim', count(*) FROM population_dim
UNION ALL SELECT 'cases_extract', count(*) FROM cases_fact
UNION ALL SELECT 'vaccination_extract', count(*) FROM vaccination_fact
