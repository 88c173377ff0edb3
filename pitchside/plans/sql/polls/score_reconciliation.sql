-- uses: snapshots, typed_events, live_events
WITH last_words AS (
    SELECT match_id, poll_id, position FROM snapshots
    WHERE state = 'finished'
    QUALIFY row_number() OVER (
        PARTITION BY match_id ORDER BY fetched_at DESC, poll_id DESC, position DESC) = 1
), standing AS (
    SELECT DISTINCT match_id, match_event_id, type_name = 'goal' AS is_goal
    FROM typed_events SEMI JOIN last_words USING (poll_id, position)
    WHERE type_name IN ('goal', 'penalty', 'owngoal') AND match_event_id IS NOT NULL
), confirmed AS (
    SELECT match_id, match_event_id FROM standing WHERE is_goal
), announced AS (
    SELECT DISTINCT match_id, match_event_id FROM live_events
    WHERE type_name = 'goal' AND match_event_id IS NOT NULL
), counted AS (
    SELECT match_id,
           (SELECT count(*) FROM announced WHERE match_id = m.match_id) AS live_goals,
           (SELECT count(*) FROM confirmed WHERE match_id = m.match_id) AS final_goals,
           (SELECT count(*) FROM (FROM announced EXCEPT FROM confirmed) WHERE match_id = m.match_id)
               AS withdrawn_goals,
           (SELECT count(*) FROM (FROM confirmed EXCEPT FROM announced) WHERE match_id = m.match_id)
               AS missed_goals,
           (SELECT count(*) FROM standing WHERE match_id = m.match_id AND NOT is_goal)
               AS uncounted_goals
    FROM last_words m
)
SELECT *, withdrawn_goals + missed_goals + uncounted_goals = 0 AS agrees FROM counted
