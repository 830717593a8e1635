-- needs: cases_fact, vaccination_fact
-- Latest cumulative figures of every listed country with their ranks.
WITH latest AS (
    SELECT c.name AS Country_name, c.alpha_3 AS Country_code,
           (SELECT max_by(Cumulative_cases_per_million, (Date_reported, Cumulative_cases_per_million)) FROM cases_fact f
            WHERE f.Country_code = c.alpha_3 AND Cumulative_cases_per_million IS NOT NULL) AS cases_per_million,
           (SELECT max_by(Cumulative_deaths_per_million, (Date_reported, Cumulative_deaths_per_million)) FROM cases_fact f
            WHERE f.Country_code = c.alpha_3 AND Cumulative_deaths_per_million IS NOT NULL) AS deaths_per_million,
           (SELECT max_by(cumulative_vaccine_doses_administered_per_hundred,
                          (date, cumulative_vaccine_doses_administered_per_hundred)) FROM vaccination_fact f
            WHERE f.Country_code = c.alpha_3 AND cumulative_vaccine_doses_administered_per_hundred IS NOT NULL) AS doses_per_hundred,
           (SELECT avg(s) FROM (SELECT max(StringencyIndex_Average) AS s FROM policy_daily p
                                WHERE p.CountryCode = c.alpha_3 AND Jurisdiction = 'NAT_TOTAL' GROUP BY Date)) AS mean_stringency
    FROM country_codes c
)
SELECT Country_name, Country_code, cases_per_million,
       CASE WHEN cases_per_million IS NOT NULL
            THEN 1 + (SELECT count(*) FROM latest o WHERE o.cases_per_million > l.cases_per_million) END AS cases_rank,
       deaths_per_million,
       CASE WHEN deaths_per_million IS NOT NULL
            THEN 1 + (SELECT count(*) FROM latest o WHERE o.deaths_per_million > l.deaths_per_million) END AS deaths_rank,
       doses_per_hundred,
       CASE WHEN doses_per_hundred IS NOT NULL
            THEN 1 + (SELECT count(*) FROM latest o WHERE o.doses_per_hundred > l.doses_per_hundred) END AS doses_rank,
       mean_stringency
FROM latest l
