-- uses: team_results
SELECT team_id AS team_a_id, opponent_id AS team_b_id, count(*) AS meetings,
       count(*) FILTER (scored > conceded) AS a_wins,
       count(*) FILTER (scored = conceded) AS draws,
       count(*) FILTER (scored < conceded) AS b_wins,
       sum(scored)::BIGINT AS a_goals, sum(conceded)::BIGINT AS b_goals,
       first(match_id ORDER BY match_date DESC NULLS LAST, match_id DESC) AS last_match_id
FROM team_results
WHERE team_id < opponent_id
GROUP BY ALL
