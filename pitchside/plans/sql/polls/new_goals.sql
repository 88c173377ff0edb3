-- uses: live_events
SELECT match_event_id, match_id, team_id, player_name, minute,
       format('GOAL! {}'' {} scores for {}.', coalesce(minute::VARCHAR, 'unknown'),
              coalesce(player_name, 'unknown'), coalesce(team_id::VARCHAR, 'unknown')) AS message
FROM live_events
WHERE type_name = 'goal' AND match_event_id IS NOT NULL
  AND match_event_id NOT IN (SELECT match_event_id FROM match_event WHERE event_type_id = 14)
QUALIFY row_number() OVER (PARTITION BY match_event_id ORDER BY turn) = 1
