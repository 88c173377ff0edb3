-- uses: accepted_snapshots, valid_events, added_events
WITH all_rows AS (
    SELECT match_id, match_minute, half, possession_home, shots_home, shots_away,
           false AS added, match_minute_stats_id AS place
    FROM match_minute_stats SEMI JOIN accepted_snapshots USING (match_id)
    WHERE match_minute IS NOT NULL
    UNION ALL
    SELECT match_id, match_minute, half, possession_home, shots_home, shots_away,
           true, row_number() OVER (ORDER BY fetched_at, poll_id, position)
    FROM accepted_snapshots
), all_goals AS (
    SELECT * FROM (
        SELECT match_event_id, match_id, match_minute, team_id, event_type_id
        FROM match_event JOIN match_minute_stats USING (match_minute_stats_id)
        UNION ALL
        SELECT match_event_id, match_id, match_minute, team_id, event_type_id FROM added_events
    )
    WHERE event_type_id = 14 AND match_event_id IN (
        SELECT match_event_id FROM player_match_event
        UNION SELECT match_event_id FROM valid_events WHERE linkable)
), minutes AS (
    SELECT *, bool_and(added) OVER (PARTITION BY match_id, match_minute) AS is_new
    FROM all_rows JOIN football_match USING (match_id)
    QUALIFY row_number() OVER (
        PARTITION BY match_id, match_minute ORDER BY half NULLS LAST, added, place) = 1
)
SELECT m.match_id, m.match_minute::INT AS match_minute, coalesce(half, 0)::INT AS half,
       coalesce(possession_home, 0)::INT AS possession_home,
       coalesce(shots_home, 0)::INT AS shots_home, coalesce(shots_away, 0)::INT AS shots_away,
       count(*) FILTER (team_id = home_team_id) AS home_score,
       count(*) FILTER (team_id = away_team_id) AS away_score, is_new
FROM minutes m
LEFT JOIN all_goals g ON g.match_id = m.match_id AND g.match_minute <= m.match_minute
GROUP BY ALL
