-- The statements that a load takes, and whether each can be linked to its player.
-- uses: live_events, accepted_snapshots
SELECT *,
       coalesce(player_id IS NOT NULL AND length(player_name) <= 50
                AND (related_player_id IS NULL OR length(related_player_name) <= 50),
                false) AS linkable
FROM live_events SEMI JOIN accepted_snapshots USING (poll_id, position)
WHERE match_event_id IS NOT NULL
  AND event_type_id IN (10, 14, 15, 16, 17, 18, 19, 20)
  AND (team_id IS NULL OR team_id IN (SELECT team_id FROM team))
