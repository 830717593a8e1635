-- The population indicator in long form, one row per economy and published year.
SELECT economy, Country, 2019 AS Year, YR2019 AS population FROM population_wide
UNION ALL SELECT economy, Country, 2020, YR2020 FROM population_wide
UNION ALL SELECT economy, Country, 2021, YR2021 FROM population_wide
UNION ALL SELECT economy, Country, 2022, YR2022 FROM population_wide
