-- The population indicator's ids and published years as landed.
SELECT economy, Country, YR2019, YR2020, YR2021, YR2022 FROM population_wide
