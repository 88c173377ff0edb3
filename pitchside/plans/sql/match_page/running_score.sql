-- uses: goals
SELECT match_id, match_minute,
       count(*) FILTER (team_id = home_team_id) AS home_goals,
       count(*) FILTER (team_id = away_team_id) AS away_goals,
       (sum(home_goals) OVER so_far)::BIGINT AS home_score,
       (sum(away_goals) OVER so_far)::BIGINT AS away_score
FROM goals
WHERE match_minute IS NOT NULL
GROUP BY match_id, match_minute
WINDOW so_far AS (PARTITION BY match_id ORDER BY match_minute)
