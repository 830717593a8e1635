-- needs: cases_extract
-- Distinct codes of the chosen display names.
SELECT DISTINCT Country_code FROM cases_extract
WHERE Country_name IN ('Federated Provinces of Arvenland', 'Republic of Nalvora')
