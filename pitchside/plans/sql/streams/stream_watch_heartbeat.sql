-- uses: stream_watch_expiry
SELECT * EXCLUDE (timed_out) REPLACE (
    if(timed_out, 'expired', outcome) AS outcome,
    if(timed_out, deadline, ended_at) AS ended_at,
    if(timed_out, 1, stop_signals) AS stop_signals
)
FROM (
    SELECT *, outcome = 'watching' AND deadline < now() - INTERVAL 5 MINUTE AS timed_out
    FROM stream_watch_expiry
)
