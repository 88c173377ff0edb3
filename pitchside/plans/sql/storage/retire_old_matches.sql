WITH matches AS (
    SELECT *, coalesce(epoch(match_date) < epoch(TIMESTAMP '2024-07-01'), false) AS old
    FROM football_match
), assignments AS (
    SELECT t.*, old FROM match_assignment t JOIN matches USING (match_id)
), stats AS (
    SELECT t.*, old FROM match_minute_stats t JOIN matches USING (match_id)
), events AS (
    SELECT t.*, old FROM match_event t JOIN stats USING (match_minute_stats_id)
), links AS (
    SELECT t.*, old FROM player_match_event t JOIN events USING (match_event_id)
), own AS (
    SELECT 'football_match' AS table_name, match_id AS id, to_json(t) AS content, old FROM matches t
    UNION ALL SELECT 'match_assignment', match_assignment_id, to_json(t), old FROM assignments t
    UNION ALL SELECT 'match_minute_stats', match_minute_stats_id, to_json(t), old FROM stats t
    UNION ALL SELECT 'match_event', match_event_id, to_json(t), old FROM events t
    UNION ALL SELECT 'player_match_event', player_match_event_id, to_json(t), old FROM links t
), shared AS (
    SELECT 'team' AS table_name, team_id AS id, to_json(t) AS content FROM team t
    UNION ALL SELECT 'competition', competition_id, to_json(t) FROM competition t
    UNION ALL SELECT 'season', season_id, to_json(t) FROM season t
    UNION ALL SELECT 'player', player_id, to_json(t) FROM player t
), pointed_to AS (
    SELECT 'team' AS table_name, unnest([home_team_id, away_team_id]) AS id FROM matches WHERE old
    UNION SELECT 'team', team_id FROM events WHERE old
    UNION SELECT 'competition', competition_id FROM assignments WHERE old
    UNION SELECT 'season', season_id FROM assignments WHERE old
    UNION SELECT 'player', unnest([player_id, related_player_id]) FROM links WHERE old
), stored AS (
    SELECT * FROM own
    UNION ALL SELECT *, false FROM shared
    UNION ALL SELECT *, true FROM shared SEMI JOIN pointed_to USING (table_name, id)
)
SELECT store, table_name, count(id) AS row_count, min(id) AS lowest_id, max(id) AS highest_id,
       coalesce(sum(len(json_keys(content))
                    - list_count(json_extract_string(content, '$.*'))), 0)::BIGINT AS null_values
FROM (VALUES ('current', false), ('history', true)) AS s(store, old)
CROSS JOIN unnest(['team', 'competition', 'season', 'football_match', 'match_assignment',
                   'match_minute_stats', 'match_event', 'player', 'player_match_event'])
    AS t(table_name)
LEFT JOIN stored USING (table_name, old)
GROUP BY store, table_name
