-- The stored events that have a type and a player, with their clock.
SELECT e.*, match_id, match_minute::INT AS match_minute, half::INT AS half
FROM match_event e JOIN match_minute_stats USING (match_minute_stats_id)
WHERE event_type_id IS NOT NULL
  AND match_event_id IN (SELECT match_event_id FROM player_match_event)
