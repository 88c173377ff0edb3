-- uses: snapshots
SELECT match_id, window_start, window_end,
       count(*) FILTER (fetched_at < window_start) AS before_window,
       count(*) FILTER (fetched_at BETWEEN window_start AND window_end) AS in_window,
       count(*) FILTER (fetched_at > window_end) AS after_window,
       count(DISTINCT date_trunc('minute', fetched_at))
           FILTER (fetched_at BETWEEN window_start AND window_end) AS minutes_covered
FROM snapshots JOIN (
    SELECT match_id, match_date AS window_start, match_date + INTERVAL 3 HOUR AS window_end
    FROM football_match
    WHERE match_date IS NOT NULL
) USING (match_id)
GROUP BY ALL
