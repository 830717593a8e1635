-- Population per economy and year, 2019 to 2022 as published and 2022 carried into 2023.
SELECT economy AS Country, 2019 AS Year, YR2019 AS population FROM population_wide
UNION ALL SELECT economy, 2020, YR2020 FROM population_wide
UNION ALL SELECT economy, 2021, YR2021 FROM population_wide
UNION ALL SELECT economy, 2022, YR2022 FROM population_wide
UNION ALL SELECT economy, 2023, YR2022 FROM population_wide
