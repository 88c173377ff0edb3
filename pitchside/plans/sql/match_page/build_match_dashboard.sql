-- uses: match_timeline, match_momentum, match_info
SELECT match_id, match_minute, home_team_name AS home_team, away_team_name AS away_team,
       home_score, away_score, possession_home, possession_away, shots_home, shots_away,
       event_count, momentum
FROM match_timeline
JOIN match_momentum USING (match_id, match_minute)
JOIN match_info USING (match_id)
SEMI JOIN match_assignment USING (match_id)
