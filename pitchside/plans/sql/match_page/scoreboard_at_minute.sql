-- uses: match_timeline, match_info
SELECT match_id, home_team_name AS home_team, away_team_name AS away_team, home_logo_url,
       away_logo_url, home_score, away_score, home_score || ' - ' || away_score AS score_label
FROM match_timeline JOIN match_info USING (match_id)
WHERE match_minute = 60
