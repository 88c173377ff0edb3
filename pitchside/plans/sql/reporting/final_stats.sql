WITH closing AS (
    SELECT match_id, match_minute_stats_id, shots_home::INT AS shots_home,
           shots_away::INT AS shots_away, possession_home::INT AS possession_home
    FROM match_minute_stats
    QUALIFY row_number() OVER (
        PARTITION BY match_id
        ORDER BY match_minute DESC NULLS FIRST, half DESC NULLS FIRST,
                 match_minute_stats_id DESC) = 1
)
SELECT *, 100 - possession_home AS possession_away FROM closing
UNION ALL
SELECT match_id, NULL, 0, 0, 50, 50 FROM football_match ANTI JOIN closing USING (match_id)
