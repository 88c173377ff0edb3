-- Events are tied as stated here when polls arrive in order or in one batch.
-- uses: accepted_snapshots, added_events
SELECT poll_id, position, a.match_id, a.half, a.match_minute,
       possession_home::INT AS possession_home,
       shots_home::INT AS shots_home, shots_away::INT AS shots_away,
       attacks_home::INT AS attacks_home, attacks_away::INT AS attacks_away,
       count(match_event_id) AS events_added
FROM accepted_snapshots a LEFT JOIN added_events USING (poll_id, position)
GROUP BY ALL
