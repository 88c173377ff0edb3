-- uses: polls, snapshots
SELECT time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start, count(*) AS polls,
       count(*) FILTER (status <> 200) AS http_errors,
       count(*) FILTER (status = 429) AS rate_limited,
       count(*) FILTER (status = 200 AND poll_id NOT IN (SELECT poll_id FROM snapshots))
           AS empty_polls,
       min(json_extract_string(document, '$.rate_limit.calls_left')::INT) AS lowest_calls_left
FROM polls
GROUP BY 1
