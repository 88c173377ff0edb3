-- What goal_threat predicts: whether a side `scores` in the next ten minutes.
-- uses: timeline_rows, goals
SELECT match_id, match_minute, side, EXISTS (
    SELECT 1 FROM goals g
    WHERE g.match_id = t.match_id AND g.match_minute - t.match_minute BETWEEN 1 AND 10
      AND team_id = if(side = 'home', home_team_id, away_team_id)) AS scores
FROM (SELECT match_id, match_minute, unnest(['home', 'away']) AS side FROM timeline_rows) t
NATURAL JOIN football_match m
WHERE m.home_team_id <> m.away_team_id AND match_minute BETWEEN 1 AND 80
  AND match_date >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
