-- needs: vaccination_fact
-- First day each code's cumulative doses per hundred reached 50, 100, 150 and 200.
SELECT f.Country_code, m.milestone, min(f.date) AS first_date
FROM vaccination_fact f JOIN (VALUES (50), (100), (150), (200)) m(milestone)
  ON f.cumulative_vaccine_doses_administered_per_hundred >= m.milestone
WHERE f.Country_code IS NOT NULL
GROUP BY 1, 2
