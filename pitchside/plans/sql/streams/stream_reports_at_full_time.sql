-- uses: snapshots, responses
SELECT match_id, finished_at, count(response_id) AS answers,
       first(response_id ORDER BY fetched_at, response_id) AS response_id,
       min(fetched_at) AS answered_at
FROM (
    SELECT match_id, min(fetched_at) AS finished_at FROM snapshots
    WHERE state = 'finished' GROUP BY match_id
)
LEFT JOIN responses
    ON resource = 'reports' AND status = 200 AND try_cast(request_key AS BIGINT) = match_id
    AND fetched_at BETWEEN finished_at AND finished_at + INTERVAL 1 HOUR
GROUP BY match_id, finished_at
