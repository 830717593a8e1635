-- What every column of the six feeds holds. Empty text counts as null.
WITH cells AS (
    SELECT 'country_codes' AS feed, name, value
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM country_codes) ON COLUMNS(*) INTO NAME name VALUE value)
    UNION ALL
    SELECT 'who_daily' AS feed, name, value
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM who_daily) ON COLUMNS(*) INTO NAME name VALUE value)
    UNION ALL
    SELECT 'vaccination_daily' AS feed, name, value
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM vaccination_daily) ON COLUMNS(*) INTO NAME name VALUE value)
    UNION ALL
    SELECT 'policy_daily' AS feed, name, value
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM policy_daily) ON COLUMNS(*) INTO NAME name VALUE value)
    UNION ALL
    SELECT 'population_wide' AS feed, name, value
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM population_wide) ON COLUMNS(*) INTO NAME name VALUE value)
    UNION ALL
    SELECT 'gdp_growth_wide' AS feed, name, value
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM gdp_growth_wide) ON COLUMNS(*) INTO NAME name VALUE value)
),
columns AS (
    SELECT 'country_codes' AS feed, column_name, column_type, (SELECT count(*) FROM country_codes) AS rows FROM (DESCRIBE country_codes)
    UNION ALL
    SELECT 'who_daily' AS feed, column_name, column_type, (SELECT count(*) FROM who_daily) AS rows FROM (DESCRIBE who_daily)
    UNION ALL
    SELECT 'vaccination_daily' AS feed, column_name, column_type, (SELECT count(*) FROM vaccination_daily) AS rows FROM (DESCRIBE vaccination_daily)
    UNION ALL
    SELECT 'policy_daily' AS feed, column_name, column_type, (SELECT count(*) FROM policy_daily) AS rows FROM (DESCRIBE policy_daily)
    UNION ALL
    SELECT 'population_wide' AS feed, column_name, column_type, (SELECT count(*) FROM population_wide) AS rows FROM (DESCRIBE population_wide)
    UNION ALL
    SELECT 'gdp_growth_wide' AS feed, column_name, column_type, (SELECT count(*) FROM gdp_growth_wide) AS rows FROM (DESCRIBE gdp_growth_wide)
)
SELECT c.feed, c.column_name,
       CASE c.column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'long' WHEN 'INTEGER' THEN 'int'
                          WHEN 'DOUBLE' THEN 'double' ELSE 'date' END AS column_type,
       c.rows, count(nullif(value, '')) AS filled, count(DISTINCT nullif(value, '')) AS distinct_values,
       CASE c.column_type WHEN 'VARCHAR' THEN sum(length(nullif(value, '')))
                          WHEN 'DATE' THEN NULL ELSE sum(TRY_CAST(value AS DOUBLE)) END AS total
FROM columns c LEFT JOIN cells ON cells.feed = c.feed AND cells.name = c.column_name
GROUP BY c.feed, c.column_name, c.column_type, c.rows
