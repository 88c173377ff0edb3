-- uses: timeline_values
WITH changes AS (
    SELECT match_id, match_minute, statistic, least(15, match_minute) AS span,
           row_number() OVER series AS number,
           coalesce(home_value - lag(home_value) OVER series, 0) AS home_change,
           coalesce(away_value - lag(away_value) OVER series, 0) AS away_change
    FROM timeline_values
    WHERE statistic IN (
        'shots', 'attacks', 'possession', 'corners', 'passes', 'saves', 'fouls', 'shots_blocked')
    WINDOW series AS (PARTITION BY match_id, statistic ORDER BY match_minute)
)
SELECT match_id, match_minute, statistic,
       CASE WHEN statistic IN ('saves', 'fouls', 'shots_blocked') THEN 'defence'
            ELSE 'attack' END AS radar,
       CASE WHEN span BETWEEN 1 AND number THEN avg(home_change) OVER recent END AS home_form,
       CASE WHEN span BETWEEN 1 AND number THEN avg(away_change) OVER recent END AS away_form,
       100 * home_form / greatest(1, home_form + away_form) AS home_share,
       100 * away_form / greatest(1, home_form + away_form) AS away_share
FROM changes
WINDOW recent AS (
    PARTITION BY match_id, statistic ORDER BY match_minute ROWS greatest(span - 1, 0) PRECEDING)
