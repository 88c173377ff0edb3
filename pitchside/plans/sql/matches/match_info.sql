SELECT match_id, match_date,
       home_team_id, h.team_name AS home_team_name, h.team_code AS home_team_code,
       h.logo_url AS home_logo_url,
       away_team_id, a.team_name AS away_team_name, a.team_code AS away_team_code,
       a.logo_url AS away_logo_url
FROM football_match
JOIN team h ON h.team_id = home_team_id
JOIN team a ON a.team_id = away_team_id
