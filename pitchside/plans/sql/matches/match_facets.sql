-- uses: match_catalog
SELECT season_name, competition_name, matchup,
       (dense_rank() OVER (ORDER BY season_name DESC))::INT AS season_position,
       (dense_rank() OVER (PARTITION BY season_name ORDER BY competition_name))::INT
           AS competition_position,
       (dense_rank() OVER (PARTITION BY season_name, competition_name ORDER BY matchup))::INT
           AS matchup_position,
       count(DISTINCT match_id) AS match_count
FROM (SELECT *, home_team || ' - ' || away_team AS matchup FROM match_catalog)
GROUP BY season_name, competition_name, matchup
