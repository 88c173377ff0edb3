-- The credited goals with the teams of their match.
-- uses: credited_events
SELECT * FROM credited_events JOIN football_match USING (match_id) WHERE event_type_id = 14
