-- uses: parse_reports, final_score, credited_events, event_names
WITH unsupported AS (
    SELECT response_id
    FROM (SELECT response_id, match_id, unnest(key_events) AS claim FROM parse_reports) c
    WHERE NOT EXISTS (
        SELECT 1 FROM credited_events e NATURAL JOIN event_names
        WHERE e.match_id = c.match_id AND type_name = lower(claim.event_type)
          AND abs(e.match_minute - claim.minute) <= 2)
), claimed AS (
    SELECT *, regexp_extract(final_score, '([0-9]+) *[-–:] *([0-9]+)', ['home', 'away']) AS score
    FROM parse_reports
    WHERE outcome = 'ok'
)
SELECT response_id, match_id,
       try_cast(score.home AS BIGINT) AS claimed_home,
       try_cast(score.away AS BIGINT) AS claimed_away,
       home_goals, away_goals,
       claimed_home = home_goals AND claimed_away = away_goals AS score_agrees,
       len(key_events)::INT AS claimed_events,
       (SELECT count(*) FROM unsupported u WHERE u.response_id = c.response_id)::INT
           AS unsupported_events
FROM claimed c JOIN final_score s USING (match_id)
