-- The links after a load.
-- uses: valid_events
SELECT match_event_id, player_id, related_player_id FROM player_match_event
UNION ALL
SELECT match_event_id, player_id, related_player_id
FROM valid_events ANTI JOIN player_match_event USING (match_event_id, player_id)
WHERE linkable
QUALIFY row_number() OVER (PARTITION BY match_event_id, player_id ORDER BY turn) = 1
