-- uses: team_results
SELECT competition_id, season_id, team_id, count(*) AS played,
       count(*) FILTER (scored > conceded) AS won,
       count(*) FILTER (scored = conceded) AS drawn,
       count(*) FILTER (scored < conceded) AS lost,
       sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
       3 * won + drawn AS points,
       (rank() OVER (
           PARTITION BY competition_id, season_id
           ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC))::INT AS place
FROM team_results
JOIN (SELECT DISTINCT match_id, competition_id, season_id FROM match_assignment) USING (match_id)
GROUP BY competition_id, season_id, team_id
