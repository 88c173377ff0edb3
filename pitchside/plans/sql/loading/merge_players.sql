-- uses: live_events
WITH mentions AS (
    SELECT player_id, player_name, fetched_at, poll_id, position, 1 AS role, entry FROM live_events
    UNION ALL
    SELECT related_player_id, related_player_name, fetched_at, poll_id, position, 2, entry
    FROM live_events
)
SELECT *, false AS is_new FROM player
UNION ALL
SELECT player_id, player_name, true
FROM mentions ANTI JOIN player USING (player_id)
WHERE player_id IS NOT NULL AND length(player_name) <= 50
QUALIFY row_number() OVER (
    PARTITION BY player_id ORDER BY fetched_at, poll_id, position, role, entry) = 1
