-- uses: snapshot_minute_stats, live_events
WITH extremes AS (
    SELECT poll_id, position, match_id, half,
           least(*COLUMNS('_(minute|home|away)$')) AS lowest,
           greatest(*COLUMNS('_(minute|home|away)$')) AS highest
    FROM snapshot_minute_stats
), judged AS (
    SELECT poll_id, position, 0 AS entry, match_id, [
        CASE WHEN match_id NOT IN (SELECT match_id FROM football_match) THEN 'unknown_match' END,
        CASE WHEN half NOT BETWEEN 1 AND 5 THEN 'bad_half' END,
        CASE WHEN lowest < -32768 OR highest > 32767 THEN 'out_of_range' END
    ] AS rules
    FROM extremes
    UNION ALL
    SELECT poll_id, position, entry, match_id, [
        CASE WHEN match_event_id IS NULL THEN 'null_event_id'
             WHEN entry > min(entry) OVER (PARTITION BY poll_id, position, match_event_id)
             THEN 'repeated_event_id' END,
        CASE WHEN event_type_id NOT IN (10, 14, 15, 16, 17, 18, 19, 20)
             THEN 'unknown_event_type' END,
        CASE WHEN team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM team)
             THEN 'unknown_team' END,
        CASE WHEN player_id IS NULL THEN 'null_player'
             WHEN player_name IS NULL OR length(player_name) > 50 THEN 'bad_player_name' END,
        CASE WHEN related_player_id IS NOT NULL
              AND (related_player_name IS NULL OR length(related_player_name) > 50)
             THEN 'bad_related_name' END
    ]
    FROM live_events
)
SELECT * FROM (SELECT poll_id, position, entry, unnest(rules) AS rule, match_id FROM judged)
WHERE rule IS NOT NULL
