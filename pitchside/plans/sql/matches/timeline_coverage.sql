WITH placed AS (
    SELECT match_id, half, match_minute::INT AS match_minute FROM match_minute_stats
    WHERE half IS NOT NULL AND match_minute >= 0
), spans AS (
    SELECT match_id, count(*) AS placed_rows,
           count(*) - count(DISTINCT (half, match_minute)) AS repeats,
           min(match_minute) AS first_minute, max(match_minute) AS last_minute
    FROM placed GROUP BY match_id
), missing AS (
    SELECT match_id,
           match_minute - row_number() OVER (PARTITION BY match_id ORDER BY match_minute) AS run
    FROM (SELECT match_id, unnest(range(first_minute, last_minute)) AS match_minute FROM spans)
    ANTI JOIN placed USING (match_id, match_minute)
), gaps AS (
    SELECT match_id, sum(size) AS total, max(size) AS longest
    FROM (SELECT match_id, count(*) AS size FROM missing GROUP BY match_id, run)
    GROUP BY match_id
)
SELECT match_id, stats_rows, stats_rows - coalesce(placed_rows, 0) AS unplaced_rows,
       coalesce(repeats, 0) AS repeated_rows, first_minute, last_minute,
       coalesce(total, 0)::INT AS missing_minutes, coalesce(longest, 0)::INT AS longest_gap
FROM (SELECT match_id, count(*) AS stats_rows FROM match_minute_stats GROUP BY match_id)
LEFT JOIN spans USING (match_id)
LEFT JOIN gaps USING (match_id)
