-- uses: snapshots, statements
WITH stated AS (
    SELECT *, [event_type_id, team_id, minute, player_id, related_player_id]::VARCHAR AS facts
    FROM statements
    WHERE match_event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY poll_id, position, match_event_id ORDER BY entry) = 1
), changes AS (
    SELECT * FROM stated
    QUALIFY facts IS DISTINCT FROM lag(facts) OVER (PARTITION BY match_event_id ORDER BY turn)
), last_snapshots AS (
    SELECT poll_id, position FROM snapshots
    QUALIFY row_number() OVER (
        PARTITION BY match_id ORDER BY fetched_at DESC, poll_id DESC, position DESC) = 1
)
SELECT match_event_id, (row_number() OVER history)::INT AS version, match_id, event_type_id,
       team_id, minute, player_id, related_player_id,
       fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to,
       match_event_id NOT IN (
           SELECT match_event_id FROM stated JOIN last_snapshots USING (poll_id, position))
           AS withdrawn
FROM changes
WINDOW history AS (PARTITION BY match_event_id ORDER BY turn)
