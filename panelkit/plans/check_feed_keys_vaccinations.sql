-- (date, location_key) groups of the vaccination feed that repeat or have a null key.
SELECT date, location_key, count(*) AS rows,
       count(DISTINCT (new_persons_vaccinated, cumulative_persons_vaccinated, new_persons_fully_vaccinated,
                       cumulative_persons_fully_vaccinated, new_vaccine_doses_administered,
                       cumulative_vaccine_doses_administered, new_persons_vaccinated_type_a,
                       cumulative_persons_vaccinated_type_a, new_vaccine_doses_administered_type_b,
                       cumulative_vaccine_doses_administered_type_b)) AS distinct_rows
FROM vaccination_daily
GROUP BY date, location_key HAVING count(*) > 1 OR location_key IS NULL
