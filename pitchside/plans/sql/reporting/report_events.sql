-- uses: match_events
SELECT match_event_id, player_id, e.match_id,
       row_number() OVER (
           PARTITION BY e.match_id
           ORDER BY e.match_minute NULLS LAST, half NULLS LAST, match_event_id, player_id)
           AS position,
       e.match_minute, half::INT AS half, type_name AS event_type, team_name, player_name,
       event_type_id IN (14, 18, 19, 20) AS significant
FROM match_events e JOIN match_minute_stats USING (match_minute_stats_id) JOIN team USING (team_id)
