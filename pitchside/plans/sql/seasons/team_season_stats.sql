-- uses: counter_values
WITH closing AS (
    SELECT * FROM counter_values JOIN football_match USING (match_id)
    WHERE home_team_id <> away_team_id AND half + match_minute + home_value + away_value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_id, counter
        ORDER BY half DESC, match_minute DESC, match_minute_stats_id DESC) = 1
), sides AS (
    SELECT match_id, counter, home_team_id AS team_id, home_value AS own, away_value AS other
    FROM closing
    UNION ALL SELECT match_id, counter, away_team_id, away_value, home_value FROM closing
)
SELECT season_id, team_id, counter, count(*) AS match_count,
       avg(own) AS mean_for, avg(other) AS mean_against
FROM sides JOIN (SELECT DISTINCT match_id, season_id FROM match_assignment) USING (match_id)
GROUP BY ALL
