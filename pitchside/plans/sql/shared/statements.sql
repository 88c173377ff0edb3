-- Each entry of each snapshot's events, numbered in poll order by `turn`.
-- uses: snapshots
SELECT * EXCLUDE (e), e.id AS match_event_id, e.fixture_id, e.participant_id AS team_id,
       e.type_id AS event_type_id, e.minute, e.extra_minute, e.player_id, e.player_name,
       e.related_player_id, e.related_player_name,
       row_number() OVER (ORDER BY fetched_at, poll_id, position, entry) AS turn
FROM (
    SELECT * EXCLUDE (statistics, events),
           generate_subscripts(events, 1)::INT AS entry, unnest(events) AS e
    FROM snapshots
)
