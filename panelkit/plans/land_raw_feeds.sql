-- Rows landed per raw snapshot.
SELECT 'location' AS dataset, count(*) AS rows FROM country_codes
UNION ALL SELECT 'population', count(*) FROM population_wide
UNION ALL SELECT 'gdp_growth', count(*) FROM gdp_growth_wide
UNION ALL SELECT 'cases_deaths', count(*) FROM who_daily
UNION ALL SELECT 'vaccinations', count(*) FROM vaccination_daily
    WHERE location_key IS NOT NULL AND strpos(location_key, '_') = 0
UNION ALL SELECT 'government_measures', count(*) FROM policy_daily
