-- Cumulative doses of every location over distinct rows, holes filled linearly by position;
-- rows of one key and day are ordered by their values, nulls first.
WITH rows AS (
    SELECT *, row_number() OVER (PARTITION BY location_key ORDER BY date,
               cumulative_vaccine_doses_administered NULLS FIRST, new_persons_vaccinated NULLS FIRST,
               cumulative_persons_vaccinated NULLS FIRST, new_persons_fully_vaccinated NULLS FIRST,
               cumulative_persons_fully_vaccinated NULLS FIRST, new_vaccine_doses_administered NULLS FIRST,
               new_persons_vaccinated_type_a NULLS FIRST, cumulative_persons_vaccinated_type_a NULLS FIRST,
               new_vaccine_doses_administered_type_b NULLS FIRST,
               cumulative_vaccine_doses_administered_type_b NULLS FIRST) AS i
    FROM (SELECT DISTINCT * FROM vaccination_daily WHERE location_key IS NOT NULL)
),
known AS (
    SELECT *,
           max(CASE WHEN cumulative_vaccine_doses_administered IS NOT NULL THEN i END)
               OVER (PARTITION BY location_key ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS i0,
           min(CASE WHEN cumulative_vaccine_doses_administered IS NOT NULL THEN i END)
               OVER (PARTITION BY location_key ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS i1
    FROM rows
)
SELECT k.location_key, k.date, k.cumulative_vaccine_doses_administered,
       CASE WHEN k.cumulative_vaccine_doses_administered IS NOT NULL THEN k.cumulative_vaccine_doses_administered::DOUBLE
            WHEN k.i0 IS NULL THEN NULL
            WHEN k.i1 IS NULL THEN a.cumulative_vaccine_doses_administered::DOUBLE
            ELSE a.cumulative_vaccine_doses_administered
                 + (b.cumulative_vaccine_doses_administered - a.cumulative_vaccine_doses_administered)::DOUBLE
                   * (k.i - k.i0) / (k.i1 - k.i0) END AS filled
FROM known k
LEFT JOIN rows a ON a.location_key = k.location_key AND a.i = k.i0
LEFT JOIN rows b ON b.location_key = k.location_key AND b.i = k.i1
