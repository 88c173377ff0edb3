-- uses: schedule_next_day_matches
SELECT coalesce(s.match_id, p.match_id) AS match_id, match_day, window_start,
       poll_id, fetched_at, status,
       CASE WHEN match_day IS NULL THEN 'unscheduled'
            WHEN poll_id IS NOT NULL THEN 'polled'
            WHEN window_end < (SELECT max(fetched_at) FROM poll_response) THEN 'missed'
            ELSE 'pending' END AS outcome
FROM (SELECT DISTINCT poll_id, match_id, fetched_at, status FROM poll_response) p
FULL JOIN schedule_next_day_matches s
    ON s.match_id = p.match_id AND fetched_at BETWEEN window_start AND window_end
