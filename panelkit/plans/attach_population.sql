-- National policy rows with the population of their code and year (2022 for later years).
WITH pop AS (
    SELECT economy AS code, 2019 AS yr, YR2019 AS population FROM population_wide
    UNION ALL SELECT economy, 2020, YR2020 FROM population_wide
    UNION ALL SELECT economy, 2021, YR2021 FROM population_wide
    UNION ALL SELECT economy, 2022, YR2022 FROM population_wide
),
nat AS (
    SELECT CountryCode, CAST(strptime(lpad(CAST(Date AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS Date,
           StringencyIndex_Average
    FROM policy_daily WHERE Jurisdiction = 'NAT_TOTAL'
)
SELECT n.*, p.population FROM nat n LEFT JOIN pop p ON p.code = n.CountryCode AND p.yr = least(year(n.Date), 2022)
