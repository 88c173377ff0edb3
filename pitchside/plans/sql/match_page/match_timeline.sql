-- uses: timeline_rows, credited_events
WITH counted AS (
    SELECT match_id, t.match_minute,
           count(*) FILTER (e.match_minute = t.match_minute AND event_type_id = 10) AS var,
           count(*) FILTER (e.match_minute = t.match_minute AND event_type_id = 14) AS goal,
           count(*) FILTER (e.match_minute = t.match_minute AND event_type_id = 15) AS owngoal,
           count(*) FILTER (e.match_minute = t.match_minute AND event_type_id = 16) AS penalty,
           count(*) FILTER (e.match_minute = t.match_minute AND event_type_id = 17)
               AS missed_penalty,
           count(*) FILTER (e.match_minute = t.match_minute AND event_type_id = 18)
               AS substitution,
           count(*) FILTER (e.match_minute = t.match_minute AND event_type_id = 19) AS yellowcard,
           count(*) FILTER (e.match_minute = t.match_minute AND event_type_id = 20) AS redcard,
           count(*) FILTER (e.match_minute = t.match_minute) AS event_count,
           count(*) FILTER (e.match_minute = t.match_minute AND event_type_id = 14
                            AND team_id = home_team_id) AS home_goals,
           count(*) FILTER (e.match_minute = t.match_minute AND event_type_id = 14
                            AND team_id = away_team_id) AS away_goals,
           count(*) FILTER (e.match_minute <= t.match_minute AND event_type_id = 14
                            AND team_id = home_team_id) AS home_score,
           count(*) FILTER (e.match_minute <= t.match_minute AND event_type_id = 14
                            AND team_id = away_team_id) AS away_score
    FROM timeline_rows t
    JOIN football_match USING (match_id)
    LEFT JOIN credited_events e USING (match_id)
    GROUP BY ALL
)
SELECT * FROM timeline_rows JOIN counted USING (match_id, match_minute)
