-- uses: snapshots
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at, poll_id, position) AS turn FROM snapshots
)
SELECT match_id, state, fetched_at AS as_of, half, match_minute,
       (state = 'finished')::BIGINT AS stop_signals
FROM ordered
QUALIFY turn = coalesce(min(turn) FILTER (state = 'finished') OVER (PARTITION BY match_id),
                        max(turn) OVER (PARTITION BY match_id))
