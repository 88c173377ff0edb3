-- uses: snapshots, snapshot_statistics
WITH means AS (
    SELECT poll_id, position, statistic_name AS name, avg(stat_value) AS value
    FROM snapshot_statistics
    WHERE stat_value IS NOT NULL AND statistic_name IS NOT NULL
      AND CASE statistic_name[:-6]
              WHEN 'shots_total' THEN 'shots'
              WHEN 'dangerous_attacks' THEN 'danger_attacks'
              WHEN 'shots_insidebox' THEN 'shots_inside'
              WHEN 'shots_outsidebox' THEN 'shots_outside'
              WHEN 'ball_possession' THEN 'possession'
              ELSE statistic_name[:-6] END || statistic_name[-5:]
          NOT IN (SELECT column_name FROM (DESCRIBE match_minute_stats))
    GROUP BY ALL
)
SELECT poll_id, position, match_id, half, match_minute,
       max(value) FILTER (name = 'counter_attacks_home') AS counter_attacks_home,
       max(value) FILTER (name = 'counter_attacks_away') AS counter_attacks_away,
       coalesce(list({'name': name, 'value': value} ORDER BY name)
                    FILTER (name NOT IN ('counter_attacks_home', 'counter_attacks_away')), [])
           AS extras
FROM snapshots LEFT JOIN means USING (poll_id, position)
WHERE state = 'live'
GROUP BY ALL
