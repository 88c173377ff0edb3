-- uses: match_timeline, match_momentum
SELECT match_id,
       ['away_ahead', 'level', 'home_ahead'][sign(home_score - away_score) + 2] AS score_state,
       count(*) AS minutes, min(match_minute) AS first_minute,
       count(*) FILTER (momentum > 0) AS home_on_top,
       count(*) FILTER (momentum < 0) AS away_on_top,
       avg(momentum) AS mean_momentum
FROM match_timeline
JOIN match_momentum USING (match_id, match_minute)
JOIN football_match USING (match_id)
WHERE home_team_id <> away_team_id
GROUP BY ALL
