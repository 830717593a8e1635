-- GDP growth per economy and year.
SELECT economy AS Country, 2019 AS Year, YR2019 AS gdp_growth FROM gdp_growth_wide
UNION ALL SELECT economy, 2020, YR2020 FROM gdp_growth_wide
UNION ALL SELECT economy, 2021, YR2021 FROM gdp_growth_wide
UNION ALL SELECT economy, 2022, YR2022 FROM gdp_growth_wide
