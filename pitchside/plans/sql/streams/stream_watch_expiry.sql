-- uses: snapshots
WITH timed AS (
    SELECT s.*,
           coalesce(match_date, min(fetched_at) OVER (PARTITION BY match_id)) + INTERVAL 3 HOUR
               AS deadline
    FROM snapshots s LEFT JOIN football_match USING (match_id)
), watches AS (
    SELECT match_id, deadline,
           min(fetched_at) FILTER (fetched_at <= deadline AND state = 'finished') AS finished_at,
           last(state ORDER BY fetched_at, poll_id, position) FILTER (fetched_at <= deadline)
               AS last_state,
           count(*) FILTER (fetched_at > deadline) AS overdue_snapshots
    FROM timed
    GROUP BY ALL
)
SELECT match_id, deadline,
       CASE WHEN finished_at IS NOT NULL THEN 'finished'
            WHEN deadline < clock THEN 'expired'
            ELSE 'watching' END AS outcome,
       CASE outcome WHEN 'finished' THEN finished_at WHEN 'expired' THEN deadline END AS ended_at,
       last_state, overdue_snapshots, (outcome <> 'watching')::BIGINT AS stop_signals
FROM watches, (SELECT max(fetched_at) AS clock FROM poll_response)
