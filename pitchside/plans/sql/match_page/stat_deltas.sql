-- uses: timeline_rows
SELECT match_id, match_minute,
       coalesce(COLUMNS('^(.*_(home|away))$') - lag(COLUMNS('^(.*_(home|away))$'))
                OVER (PARTITION BY match_id ORDER BY match_minute), 0) AS '\1_change'
FROM (SELECT * EXCLUDE (possession_away) FROM timeline_rows)
