WITH totals AS (
    SELECT match_minute::INT AS match_minute,
           shots_home::INT + shots_away AS shots,
           attacks_home::INT + attacks_away AS attacks,
           danger_attacks_home::INT + danger_attacks_away AS danger_attacks,
           corners_home::INT + corners_away AS corners,
           passes_home::INT + passes_away AS passes
    FROM match_minute_stats
    WHERE match_minute IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_id, match_minute ORDER BY half NULLS LAST, match_minute_stats_id) = 1
)
SELECT match_minute, statistic, count(*) AS match_count, quantile_disc(total, 0.1) AS p10,
       quantile_disc(total, 0.5) AS p50, quantile_disc(total, 0.9) AS p90
FROM totals UNPIVOT (total FOR statistic IN (shots, attacks, danger_attacks, corners, passes))
GROUP BY ALL
