-- uses: snapshots, snapshot_minute_stats, live_events, match_info
WITH latest AS (
    SELECT w.match_id, fetched_at AS as_of, w.half, w.match_minute, possession_home
    FROM snapshot_minute_stats w JOIN snapshots USING (poll_id, position)
    QUALIFY row_number() OVER (
        PARTITION BY w.match_id ORDER BY fetched_at DESC, poll_id DESC, position DESC) = 1
), scored AS (
    SELECT match_id, match_event_id, team_id FROM live_events
    WHERE type_name = 'goal' AND player_id IS NOT NULL
)
SELECT match_id, home_team_name AS home_team, away_team_name AS away_team, as_of, half,
       match_minute, possession_home,
       count(DISTINCT match_event_id) FILTER (team_id = home_team_id) AS home_score,
       count(DISTINCT match_event_id) FILTER (team_id = away_team_id) AS away_score
FROM latest JOIN match_info USING (match_id) LEFT JOIN scored USING (match_id)
GROUP BY ALL
