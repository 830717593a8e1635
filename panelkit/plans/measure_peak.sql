-- needs: cases_extract
-- Largest new cases per million over the chosen countries and over all.
SELECT max(CASE WHEN Country_name IN ('Federated Provinces of Arvenland', 'Republic of Nalvora')
                THEN New_cases_per_million END) AS chosen_peak,
       max(New_cases_per_million) AS overall_peak
FROM cases_extract
