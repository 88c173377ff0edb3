-- The events after a load, with their match.
-- uses: added_events
SELECT match_event_id, match_id, event_type_id::INT AS event_type_id, team_id
FROM match_event JOIN match_minute_stats USING (match_minute_stats_id)
UNION ALL
SELECT match_event_id, match_id, event_type_id, team_id FROM added_events
