-- One stats row per match and minute, with nulls as 0.
SELECT match_id, match_minute::INT AS match_minute, coalesce(half, 0)::INT AS half,
       coalesce(COLUMNS('^(.*_(home|away))$'), 0)::INT AS '\1',
       100 - coalesce(possession_home, 0)::INT AS possession_away
FROM (
    SELECT * FROM match_minute_stats
    WHERE match_minute IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_id, match_minute ORDER BY half NULLS LAST, match_minute_stats_id) = 1
)
