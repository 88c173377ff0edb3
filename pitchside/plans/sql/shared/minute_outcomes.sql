-- What win_probability predicts: `label` 0, 1 or 2 for a home win, draw or away win.
-- uses: final_score, timeline_rows
SELECT match_id, match_minute, 1 - sign(home_goals - away_goals) AS label,
       match_date < TIMESTAMPTZ '2025-01-01 00:00:00+00' AS past
FROM football_match NATURAL JOIN final_score NATURAL JOIN timeline_rows
WHERE home_team_id <> away_team_id AND match_date IS NOT NULL AND match_minute BETWEEN 1 AND 90
