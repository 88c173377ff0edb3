-- uses: goals, match_momentum
SELECT match_event_id, g.match_id, team_id, g.match_minute, m.match_minute AS prior_minute,
       CASE WHEN team_id = away_team_id THEN -momentum ELSE momentum END AS scorer_momentum,
       scorer_momentum < 0 AS against_play
FROM goals g
LEFT JOIN match_momentum m ON m.match_id = g.match_id AND m.match_minute < g.match_minute
WHERE g.match_minute IS NOT NULL AND home_team_id <> away_team_id
  AND team_id IN (home_team_id, away_team_id)
QUALIFY row_number() OVER (PARTITION BY match_event_id ORDER BY m.match_minute DESC) = 1
