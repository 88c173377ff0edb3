-- uses: running_score
WITH endings AS (
    SELECT match_id, arg_max(home_score, match_minute) AS home_total,
           arg_max(away_score, match_minute) AS away_total
    FROM running_score GROUP BY match_id
), margins AS (
    SELECT *, sign(home_total - away_total) * (home_score - away_score) AS margin
    FROM running_score JOIN endings USING (match_id) JOIN football_match USING (match_id)
), onward AS (
    SELECT *, min(margin) OVER (PARTITION BY match_id ORDER BY match_minute DESC) AS worst_to_come
    FROM margins
)
SELECT match_id,
       CASE WHEN home_total > away_total THEN home_team_id ELSE away_team_id END AS winner_team_id,
       home_total AS home_score, away_total AS away_score, max(-margin) AS largest_deficit,
       min(match_minute) FILTER (worst_to_come > 0) AS turning_minute
FROM onward
GROUP BY ALL
HAVING min(margin) < 0
