-- The columns of team_style_clusters but the cluster.
WITH closing AS (
    SELECT * FROM match_minute_stats JOIN football_match USING (match_id)
    WHERE match_minute >= 45 AND home_team_id <> away_team_id
      AND COLUMNS('^(passes|total_crosses|fouls|tackles|dribbled_attempts)_') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_id ORDER BY match_minute DESC, match_minute_stats_id DESC) = 1
), sides AS (
    SELECT match_minute, unnest([home_team_id, away_team_id]) AS team_id,
           unnest([passes_home, passes_away]) AS passes,
           unnest([total_crosses_home, total_crosses_away]) AS total_crosses,
           unnest([fouls_home, fouls_away]) AS fouls,
           unnest([tackles_home, tackles_away]) AS tackles,
           unnest([dribbled_attempts_home, dribbled_attempts_away]) AS dribbled_attempts
    FROM closing
)
SELECT team_id, count(*) AS match_count,
       avg(COLUMNS('^(.*s)$')::DOUBLE * 90 / match_minute) AS '\1_per90'
FROM sides
GROUP BY team_id
