-- Runs of consecutive days with a stay-at-home requirement of 2 or more per jurisdiction.
WITH days AS (
    SELECT DISTINCT CountryCode, RegionCode, Jurisdiction,
           CAST(strptime(lpad(CAST(Date AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM policy_daily WHERE C6M_Stay_at_home_requirements >= 2
),
runs AS (
    SELECT *, d - CAST(row_number() OVER (PARTITION BY CountryCode, RegionCode, Jurisdiction ORDER BY d) AS INTEGER) AS run
    FROM days
)
SELECT CountryCode, RegionCode, Jurisdiction, min(d) AS start_date, max(d) AS end_date,
       CAST(count(*) AS INTEGER) AS days
FROM runs GROUP BY CountryCode, RegionCode, Jurisdiction, run
