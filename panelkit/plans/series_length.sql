-- needs: cases_extract
-- Rows of the anchor code ARV in the cases extract.
SELECT count(*) FILTER (WHERE Country_code = 'ARV') AS frames FROM cases_extract
