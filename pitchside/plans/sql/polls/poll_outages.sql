-- uses: polls, snapshots
WITH gaps AS (
    SELECT match_id, fetched_at AS gap_start,
           lead(fetched_at) OVER (PARTITION BY match_id ORDER BY fetched_at) AS gap_end
    FROM (SELECT DISTINCT match_id, fetched_at FROM snapshots)
    QUALIFY epoch_us(gap_end) - epoch_us(gap_start) > 150000000
), failed AS (
    SELECT * FROM polls ANTI JOIN snapshots USING (poll_id)
)
SELECT g.match_id, gap_start, gap_end, count(poll_id) AS failed_polls,
       count(poll_id) FILTER (status <> 200) AS http_errors
FROM gaps g
LEFT JOIN failed f ON f.match_id = g.match_id AND fetched_at > gap_start AND fetched_at < gap_end
GROUP BY ALL
