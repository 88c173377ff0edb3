SELECT match_minute_stats_id, match_id, COLUMNS(* EXCLUDE (match_minute_stats_id, match_id))::INT
FROM match_minute_stats
WHERE match_id = (
    SELECT match_id FROM football_match SEMI JOIN match_minute_stats USING (match_id)
    ORDER BY match_date DESC NULLS LAST, match_id DESC
    LIMIT 1)
