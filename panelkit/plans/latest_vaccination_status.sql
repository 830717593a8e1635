-- Latest day with cumulative doses per location, with the largest doses and persons that day.
WITH last AS (
    SELECT location_key, max(date) AS as_of_date FROM vaccination_daily
    WHERE location_key IS NOT NULL AND cumulative_vaccine_doses_administered IS NOT NULL GROUP BY 1
)
SELECT l.location_key, l.as_of_date, max(v.cumulative_vaccine_doses_administered) AS cumulative_doses,
       max(v.cumulative_persons_vaccinated) AS cumulative_persons
FROM last l JOIN vaccination_daily v ON v.location_key = l.location_key AND v.date = l.as_of_date
GROUP BY 1, 2
