-- uses: counter_values
WITH closing AS (
    SELECT match_id, half, counter, coalesce(home_value, 0) AS home, coalesce(away_value, 0) AS away
    FROM counter_values
    WHERE half IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_id, half, counter
        ORDER BY match_minute DESC NULLS LAST, match_minute_stats_id DESC) = 1
)
SELECT match_id, half, counter,
       home - lag(home, 1, 0) OVER halves AS home_value,
       away - lag(away, 1, 0) OVER halves AS away_value
FROM closing
WINDOW halves AS (PARTITION BY match_id, counter ORDER BY half)
