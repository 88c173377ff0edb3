SELECT match_minute_stats_id, match_id, half::INT AS half, match_minute::INT AS match_minute,
       copies, event_count
FROM (
    SELECT s.* EXCLUDE (match_minute_stats_id),
           min(s.match_minute_stats_id) AS match_minute_stats_id,
           count(DISTINCT s.match_minute_stats_id) AS copies,
           count(match_event_id) AS event_count
    FROM match_minute_stats s
    LEFT JOIN match_event e ON e.match_minute_stats_id = s.match_minute_stats_id
    GROUP BY ALL
)
