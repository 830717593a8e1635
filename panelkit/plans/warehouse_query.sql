-- needs: cases_extract
-- The dashboard's cases columns read back from the stored fact.
SELECT * FROM cases_extract
