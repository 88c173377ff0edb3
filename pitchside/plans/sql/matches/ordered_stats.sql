SELECT match_minute_stats_id, match_id,
       row_number() OVER (
           PARTITION BY match_id
           ORDER BY match_minute NULLS LAST, half NULLS LAST, match_minute_stats_id) AS position,
       COLUMNS(* EXCLUDE (match_minute_stats_id, match_id))::INT
FROM match_minute_stats
