-- The columns of match_brief but its text.
-- uses: final_stats, report_events
SELECT match_id,
       (SELECT count(*) FROM match_minute_stats WHERE match_id = f.match_id) AS minute_lines,
       (SELECT count(*) FROM report_events WHERE match_id = f.match_id AND significant)
           AS key_events,
       shots_home, shots_away, possession_home
FROM final_stats f SEMI JOIN match_assignment USING (match_id)
