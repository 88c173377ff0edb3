-- uses: merge_matches, merge_teams, stream_match_state, new_goals, check_load_constraints
WITH accepted AS (
    SELECT poll_id, position, match_id
    FROM snapshots SEMI JOIN merge_matches USING (match_id)
    WHERE state = 'live' AND (poll_id, position) NOT IN (
        SELECT (poll_id, position) FROM check_load_constraints
        WHERE rule IN ('bad_half', 'out_of_range'))
), valid AS (
    SELECT * FROM live_events SEMI JOIN accepted USING (poll_id, position)
    WHERE match_event_id IS NOT NULL AND event_type_id IN (10, 14, 15, 16, 17, 18, 19, 20)
      AND (team_id IS NULL OR team_id IN (SELECT team_id FROM merge_teams))
), all_goals AS (
    SELECT * FROM (
        SELECT match_event_id, match_id, team_id, event_type_id
        FROM match_event JOIN match_minute_stats USING (match_minute_stats_id)
        UNION ALL
        SELECT match_event_id, match_id, team_id, event_type_id
        FROM valid ANTI JOIN match_event USING (match_event_id)
        QUALIFY row_number() OVER (PARTITION BY match_event_id ORDER BY turn) = 1
    )
    WHERE event_type_id = 14 AND match_event_id IN (
        SELECT match_event_id FROM player_match_event
        UNION
        SELECT match_event_id FROM valid
        WHERE player_id IS NOT NULL AND length(player_name) <= 50
          AND (related_player_id IS NULL OR length(related_player_name) <= 50))
), all_rows AS (
    SELECT match_id FROM match_minute_stats UNION ALL SELECT match_id FROM accepted
), scored AS (
    SELECT match_id, is_new, assignments,
           count(*) FILTER (team_id = home_team_id) AS home_goals,
           count(*) FILTER (team_id = away_team_id) AS away_goals
    FROM merge_matches LEFT JOIN all_goals USING (match_id)
    GROUP BY ALL
)
SELECT match_id,
       CASE is_new WHEN true THEN 'seeded' WHEN false THEN 'stored' ELSE 'unknown' END AS origin,
       state,
       (SELECT count(*) FROM new_goals g WHERE g.match_id = s.match_id) AS alerts,
       (SELECT count(*) FROM all_rows r WHERE r.match_id = s.match_id) AS stats_rows,
       home_goals, away_goals,
       state = 'finished' AND coalesce(assignments, 0) > 0 AS has_brief
FROM stream_match_state s LEFT JOIN scored USING (match_id)
