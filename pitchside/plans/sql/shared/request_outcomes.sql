-- The columns of serve_report_requests but the brief's text.
-- uses: stream_reports_at_full_time, parse_reports, loaded_stats, loaded_events, loaded_links
WITH closing AS (
    SELECT *, count(*) OVER (PARTITION BY match_id) AS lines FROM loaded_stats
    QUALIFY row_number() OVER (
        PARTITION BY match_id
        ORDER BY match_minute DESC NULLS FIRST, half DESC NULLS FIRST,
                 match_minute_stats_id DESC) = 1
), valid AS (
    SELECT response_id, match_id, fetched_at
    FROM parse_reports JOIN responses USING (response_id) WHERE outcome = 'ok'
), served AS (
    SELECT match_id,
           (SELECT last(response_id ORDER BY fetched_at, response_id) FROM valid
            WHERE match_id = r.match_id AND fetched_at >= r.finished_at) AS response_id,
           coalesce(lines, 0) AS minute_lines,
           (SELECT count(*) FROM loaded_events JOIN loaded_links USING (match_event_id)
            WHERE match_id = r.match_id AND team_id IS NOT NULL
              AND event_type_id IN (14, 18, 19, 20)) AS key_events,
           if(lines IS NULL, 0, shots_home) AS shots_home,
           if(lines IS NULL, 0, shots_away) AS shots_away,
           if(lines IS NULL, 50, possession_home) AS possession_home
    FROM stream_reports_at_full_time r
    SEMI JOIN match_assignment USING (match_id) LEFT JOIN closing USING (match_id)
)
SELECT match_id, finished_at,
       CASE WHEN minute_lines IS NULL THEN 'unknown_match'
            WHEN served.response_id IS NULL THEN 'awaiting_answer'
            ELSE 'published' END AS outcome,
       served.* EXCLUDE (match_id)
FROM stream_reports_at_full_time LEFT JOIN served USING (match_id)
