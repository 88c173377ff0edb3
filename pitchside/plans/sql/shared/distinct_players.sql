-- The true numbers behind distinct_players_estimate.
SELECT coalesce(competition_id, -1) AS competition_id, coalesce(season_id, -1) AS season_id,
       count(DISTINCT person) AS truth
FROM (
    SELECT competition_id, season_id, unnest([player_id, related_player_id]) AS person
    FROM player_match_event NATURAL JOIN match_event NATURAL JOIN match_minute_stats
    NATURAL JOIN match_assignment
)
GROUP BY ROLLUP (competition_id, season_id)
