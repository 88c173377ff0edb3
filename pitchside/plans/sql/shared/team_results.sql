-- Each played match from the point of view of each of its teams.
-- uses: final_score
WITH played AS (
    SELECT * FROM football_match JOIN final_score USING (match_id)
    WHERE started AND home_team_id <> away_team_id
)
SELECT match_id, match_date, home_team_id AS team_id, away_team_id AS opponent_id,
       home_goals AS scored, away_goals AS conceded
FROM played
UNION ALL
SELECT match_id, match_date, away_team_id, home_team_id, away_goals, home_goals FROM played
