-- uses: snapshots
SELECT poll_id, position, entry, match_id, half, match_minute, s.type_id AS type_id,
       CASE WHEN s.location IN ('home', 'away')
            THEN lower(developer_name) || '_' || s.location END AS statistic_name,
       s.data.value AS stat_value
FROM (
    SELECT poll_id, position, match_id, half, match_minute,
           generate_subscripts(statistics, 1)::INT AS entry, unnest(statistics) AS s
    FROM snapshots
    WHERE state = 'live'
)
LEFT JOIN type_sheet t ON t.type_id = s.type_id
