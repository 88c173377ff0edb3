-- The timeline with one row per statistic.
-- uses: timeline_rows
SELECT match_id, match_minute, name[:-6] AS statistic,
       max(value) FILTER (name LIKE '%home') AS home_value,
       max(value) FILTER (name LIKE '%away') AS away_value
FROM timeline_rows UNPIVOT (value FOR name IN (COLUMNS('_(home|away)$')))
GROUP BY ALL
