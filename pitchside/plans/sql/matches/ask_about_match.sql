-- uses: sql_selected_match_stats, match_catalog, match_info, match_timeline, match_momentum
-- uses: timeline_values, event_feed
WITH newest AS (
    SELECT season_name, competition_name
    FROM match_assignment JOIN season USING (season_id) JOIN competition USING (competition_id)
    ORDER BY match_assignment_id DESC LIMIT 1
), requests AS (
    SELECT 'by_id' AS request, match_id, 30 AS match_minute FROM sql_selected_match_stats
    UNION
    SELECT 'by_name', match_id, 75
    FROM match_catalog SEMI JOIN newest USING (season_name, competition_name)
), labels AS (
    SELECT match_id, list(label ORDER BY position) AS labels FROM event_feed GROUP BY match_id
)
SELECT request, match_id, statistic, home_team_name AS home_team, away_team_name AS away_team,
       CASE WHEN match_id NOT IN (SELECT match_id FROM match_minute_stats) THEN 'not_started'
            WHEN home_score IS NULL THEN 'no_such_minute'
            ELSE 'ok' END AS outcome,
       home_score, away_score, momentum, home_value, away_value,
       CASE WHEN home_score IS NOT NULL THEN coalesce(labels, []) END AS event_labels
FROM (SELECT *, unnest(['passes', 'possession', 'saves']) AS statistic FROM requests)
JOIN match_info USING (match_id)
LEFT JOIN match_timeline USING (match_id, match_minute)
LEFT JOIN match_momentum USING (match_id, match_minute)
LEFT JOIN timeline_values USING (match_id, match_minute, statistic)
LEFT JOIN labels USING (match_id)
