-- uses: match_info
SELECT DISTINCT match_id, competition_id, season_id, match_date,
       home_team_name AS home_team, away_team_name AS away_team, competition_name, season_name
FROM match_assignment NATURAL JOIN match_info NATURAL JOIN competition NATURAL JOIN season
