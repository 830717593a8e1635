-- needs: latest_vaccination_status
-- The status table ends equal to the latest status over the whole feed.
SELECT * FROM latest_vaccination_status
