-- uses: snapshots, accepted_snapshots, valid_events, added_events
WITH added_links AS (
    SELECT DISTINCT match_id, match_event_id, player_id
    FROM valid_events ANTI JOIN player_match_event USING (match_event_id, player_id)
    WHERE linkable
), counted AS (
    SELECT match_id, count(*) AS live, count(a.poll_id) AS stats_added
    FROM snapshots LEFT JOIN accepted_snapshots a USING (poll_id, position, match_id)
    WHERE state = 'live'
    GROUP BY match_id
)
SELECT match_id, stats_added, live - stats_added AS snapshots_rejected,
       (SELECT count(*) FROM added_events e WHERE e.match_id = c.match_id) AS events_added,
       (SELECT count(*) FROM added_links l WHERE l.match_id = c.match_id) AS links_added
FROM counted c
