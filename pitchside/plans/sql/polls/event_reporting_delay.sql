-- uses: live_events
WITH firsts AS (
    SELECT *, match_minute - minute - coalesce(extra_minute, 0) AS delay
    FROM live_events
    WHERE match_event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_event_id ORDER BY turn) = 1
)
SELECT type_name, count(*) AS event_count, count(*) FILTER (delay > 2) AS late_events,
       avg(delay) AS mean_delay, max(delay) AS max_delay
FROM firsts
WHERE minute IS NOT NULL AND type_name IS NOT NULL AND match_minute >= 0
GROUP BY type_name
