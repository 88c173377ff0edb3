-- uses: snapshots, statements, typed_events, loaded_stats, loaded_events, loaded_links
WITH final_lists AS (
    SELECT match_id, poll_id, position FROM snapshots SEMI JOIN loaded_stats USING (match_id)
    WHERE game_over AND events IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_id ORDER BY fetched_at DESC, poll_id DESC, position DESC) = 1
), stated AS (
    SELECT match_event_id, match_id, event_type_id, team_id, player_id,
           CASE WHEN player_id IS NOT NULL AND length(player_name) <= 50
                 AND (related_player_id IS NULL OR length(related_player_name) <= 50)
                THEN concat(player_id, '/', related_player_id) END AS pairs
    FROM typed_events SEMI JOIN final_lists USING (poll_id, position)
    WHERE match_event_id IS NOT NULL AND event_type_id IN (10, 14, 15, 16, 17, 18, 19, 20)
      AND (team_id IS NULL OR team_id IN (SELECT team_id FROM team))
    QUALIFY row_number() OVER (PARTITION BY match_event_id ORDER BY turn) = 1
), held AS (
    SELECT match_event_id, match_id, event_type_id, team_id,
           list(player_id ORDER BY player_id) FILTER (player_id IS NOT NULL) AS player_ids,
           string_agg(concat(player_id, '/', related_player_id)) AS pairs
    FROM loaded_events SEMI JOIN final_lists USING (match_id)
    LEFT JOIN loaded_links USING (match_event_id)
    GROUP BY ALL
), listed AS (
    SELECT match_event_id FROM statements SEMI JOIN final_lists USING (poll_id, position)
    WHERE match_event_id IS NOT NULL
), judged AS (
    SELECT match_event_id, h, s,
           CASE WHEN h.match_id IS NULL THEN 'inserted'
                WHEN match_event_id NOT IN (FROM listed) THEN 'deleted'
                WHEN s.match_id IS NULL THEN 'kept'
                WHEN s.event_type_id IS DISTINCT FROM h.event_type_id
                  OR s.team_id IS DISTINCT FROM h.team_id OR s.pairs <> h.pairs THEN 'updated'
                ELSE 'kept' END AS action
    FROM held h FULL JOIN stated s USING (match_event_id)
)
SELECT match_event_id, coalesce(h.match_id, s.match_id) AS match_id, action,
       CASE WHEN action <> 'deleted' THEN coalesce(s.event_type_id, h.event_type_id) END
           AS event_type_id,
       CASE WHEN action <> 'deleted' THEN if(s.match_id IS NULL, h.team_id, s.team_id) END AS team_id,
       CASE WHEN action <> 'deleted'
            THEN if(s.pairs IS NULL, coalesce(h.player_ids, []), [s.player_id]) END AS player_ids
FROM judged
