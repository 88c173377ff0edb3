-- uses: live_events
WITH ties AS (
    SELECT match_event_id, poll_id AS cause_poll_id,
           min(min(turn)) OVER (arrival ROWS UNBOUNDED PRECEDING) AS new,
           min(min(turn)) OVER (arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old
    FROM live_events
    WHERE match_event_id IS NOT NULL
    GROUP BY match_event_id, poll_id
    WINDOW arrival AS (PARTITION BY match_event_id ORDER BY poll_id)
), changes AS (
    SELECT cause_poll_id, 'retract' AS change, old AS turn FROM ties WHERE new < old
    UNION ALL
    SELECT cause_poll_id, 'add', new FROM ties WHERE new IS DISTINCT FROM old
)
SELECT match_event_id,
       row_number() OVER (PARTITION BY match_event_id ORDER BY cause_poll_id, change DESC)::INT
           AS change_number,
       change, cause_poll_id, poll_id, match_id, half, match_minute, team_id, event_type_id,
       player_id
FROM changes JOIN live_events USING (turn)
