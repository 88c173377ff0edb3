-- uses: typed_events
SELECT poll_id, position, entry, match_event_id, fixture_id AS match_id, team_id, event_type_id,
       type_name, minute, player_id, player_name, related_player_id, related_player_name
FROM typed_events
