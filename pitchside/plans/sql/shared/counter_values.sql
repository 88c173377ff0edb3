-- Every stats row with one row per counter, nulls kept.
SELECT match_minute_stats_id, match_id, half::INT AS half, match_minute::INT AS match_minute,
       name[:-6] AS counter,
       max(value::INT) FILTER (name LIKE '%home') AS home_value,
       max(value::INT) FILTER (name LIKE '%away') AS away_value
FROM match_minute_stats UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('_(home|away)$')))
WHERE name <> 'possession_home'
GROUP BY ALL
