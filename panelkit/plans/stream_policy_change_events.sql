-- needs: policy_change_events
-- The event table ends equal to the change events over the whole feed.
SELECT * FROM policy_change_events
