-- needs: vaccination_fact
-- Date, code, name and daily and cumulative doses per hundred of every vaccination fact row.
SELECT date, Country_code, Country_name, new_vaccine_doses_administered_per_hundred,
       cumulative_vaccine_doses_administered_per_hundred
FROM vaccination_fact
