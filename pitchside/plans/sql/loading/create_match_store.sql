-- uses: event_names
WITH stored AS (
    SELECT 'team' AS table_name, team_id AS id, to_json(t) AS content FROM team t
    UNION ALL SELECT 'competition', competition_id, to_json(t) FROM competition t
    UNION ALL SELECT 'season', season_id, to_json(t) FROM season t
    UNION ALL SELECT 'football_match', match_id, to_json(t) FROM football_match t
    UNION ALL SELECT 'match_assignment', match_assignment_id, to_json(t) FROM match_assignment t
    UNION ALL SELECT 'event_type', event_type_id, to_json(t) FROM event_names t
    UNION ALL SELECT 'match_minute_stats', match_minute_stats_id, to_json(t)
              FROM match_minute_stats t
    UNION ALL SELECT 'match_event', match_event_id, to_json(t) FROM match_event t
    UNION ALL SELECT 'player', player_id, to_json(t) FROM player t
    UNION ALL SELECT 'player_match_event', player_match_event_id, to_json(t)
              FROM player_match_event t
)
SELECT table_name, count(id) AS row_count, min(id) AS lowest_id, max(id) AS highest_id,
       coalesce(sum(len(json_keys(content))
                    - list_count(json_extract_string(content, '$.*'))), 0)::BIGINT AS null_values
FROM unnest(['team', 'competition', 'season', 'football_match', 'match_assignment', 'event_type',
             'match_minute_stats', 'match_event', 'player', 'player_match_event']) AS t(table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
