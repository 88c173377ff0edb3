-- Each started match's day, its rows in the three fact tables, and the sum of its statistics.
WITH events AS (
    SELECT match_event_id, match_id
    FROM match_event JOIN match_minute_stats USING (match_minute_stats_id)
)
SELECT match_id, timezone('UTC', match_date)::DATE AS match_day, stats_rows,
       (SELECT count(*) FROM events WHERE match_id = m.match_id) AS event_rows,
       (SELECT count(*) FROM events JOIN player_match_event USING (match_event_id)
        WHERE match_id = m.match_id) AS link_rows,
       statistic_total
FROM football_match m
JOIN (
    SELECT match_id, count(*) AS stats_rows,
           coalesce(sum(list_sum(list_value(*COLUMNS('_(home|away)$')))), 0)::BIGINT
               AS statistic_total
    FROM match_minute_stats
    GROUP BY match_id
) USING (match_id)
