-- uses: typed_events, live_events
SELECT match_event_id, poll_id, match_id, team_id, type_name, minute, player_name, game_over
FROM typed_events
ANTI JOIN live_events USING (match_event_id)
ANTI JOIN match_event USING (match_event_id)
WHERE match_event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_event_id ORDER BY turn) = 1
