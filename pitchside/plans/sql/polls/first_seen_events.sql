-- uses: live_events
SELECT match_event_id, poll_id, match_id, half, match_minute, team_id, event_type_id, type_name,
       minute, player_id, player_name, related_player_id, related_player_name,
       count(*) OVER (PARTITION BY match_event_id) AS statements
FROM live_events
WHERE match_event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_event_id ORDER BY turn) = 1
