-- needs: cases_fact
-- The maintained table ends equal to the cases fact over the whole feed.
SELECT * FROM cases_fact
