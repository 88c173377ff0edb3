-- The credited events with their latest link.
-- uses: credited_events
SELECT * FROM credited_events JOIN player_match_event USING (match_event_id)
QUALIFY row_number() OVER (PARTITION BY match_event_id ORDER BY player_match_event_id DESC) = 1
