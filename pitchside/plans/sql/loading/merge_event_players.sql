-- uses: live_events
SELECT match_event_id, player_id, related_player_id, poll_id
FROM live_events ANTI JOIN player_match_event USING (match_event_id, player_id)
WHERE match_event_id IS NOT NULL AND player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_event_id, player_id ORDER BY turn) = 1
