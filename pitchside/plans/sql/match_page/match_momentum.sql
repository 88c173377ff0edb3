-- uses: stat_deltas
SELECT match_id, match_minute,
       CASE WHEN count(*) OVER five = 5
            THEN sum(attacks_home_change + 3 * danger_attacks_home_change) OVER five
                 + 2 * shots_home_change END::BIGINT AS home_activity,
       CASE WHEN count(*) OVER five = 5
            THEN sum(attacks_away_change + 3 * danger_attacks_away_change) OVER five
                 + 2 * shots_away_change END::BIGINT AS away_activity,
       home_activity - away_activity AS momentum,
       CASE WHEN momentum > 0 THEN momentum ELSE 0 END AS home_pressure,
       CASE WHEN momentum < 0 THEN momentum ELSE 0 END AS away_pressure
FROM stat_deltas
WINDOW five AS (PARTITION BY match_id ORDER BY match_minute ROWS 4 PRECEDING)
