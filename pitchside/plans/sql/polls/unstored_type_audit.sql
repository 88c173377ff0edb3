-- uses: snapshots
WITH listed_entries AS (
    SELECT 'statistics' AS list_name, match_id, fetched_at, unnest(statistics).type_id AS sent
    FROM snapshots WHERE state = 'live'
    UNION ALL
    SELECT 'events', match_id, fetched_at, unnest(events).type_id
    FROM snapshots WHERE state = 'live'
)
SELECT list_name, coalesce(sent, -1) AS type_id, t.type_id IS NOT NULL AS listed,
       lower(developer_name) AS type_name, count(*) AS entries,
       count(DISTINCT match_id) AS match_count, min(fetched_at) AS first_seen
FROM listed_entries LEFT JOIN type_sheet t ON t.type_id = sent
WHERE CASE list_name
    WHEN 'events' THEN sent IN (10, 14, 15, 16, 17, 18, 19, 20)
    ELSE lower(developer_name) IN (
        'possession', 'shots', 'shots_on_target', 'fouls', 'corners', 'tackles', 'attacks',
        'danger_attacks', 'shots_outside', 'shots_inside', 'hit_woodwork', 'passes',
        'successful_passes', 'key_passes', 'saves', 'big_chances_created', 'big_chances_missed',
        'successful_dribbles', 'dribbled_attempts', 'duels_won', 'free_kicks', 'interceptions',
        'offsides', 'shots_blocked', 'successful_headers', 'total_crosses', 'ball_possession',
        'dangerous_attacks', 'shots_insidebox', 'shots_outsidebox', 'shots_total')
    END IS NOT TRUE
GROUP BY ALL
