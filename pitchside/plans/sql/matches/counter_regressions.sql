WITH kept AS (
    SELECT * EXCLUDE (possession_home) FROM match_minute_stats
    WHERE half IS NOT NULL AND match_minute IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_id, half, match_minute ORDER BY match_minute_stats_id DESC) = 1
)
SELECT match_id, half::INT AS half, match_minute::INT AS match_minute, counter,
       lag(value::INT) OVER (PARTITION BY match_id, counter ORDER BY half, match_minute)
           AS previous_value,
       value::INT AS current_value
FROM kept UNPIVOT (value FOR counter IN (COLUMNS('_(home|away)$')))
QUALIFY current_value < previous_value
