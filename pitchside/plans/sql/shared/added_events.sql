-- The events that a load adds.
-- uses: valid_events
SELECT * FROM valid_events ANTI JOIN match_event USING (match_event_id)
QUALIFY row_number() OVER (PARTITION BY match_event_id ORDER BY turn) = 1
