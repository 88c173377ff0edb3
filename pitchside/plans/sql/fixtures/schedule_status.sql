-- uses: schedule_next_day_matches, stream_match_state
WITH timed AS (
    SELECT *, (SELECT coalesce(max(fetched_at), to_timestamp(0)) FROM poll_response) AS latest
    FROM schedule_next_day_matches
    LEFT JOIN (SELECT match_id, as_of FROM stream_match_state WHERE state = 'finished')
        USING (match_id)
)
SELECT match_id, match_day, schedule_name, group_name,
       CASE WHEN as_of IS NOT NULL THEN 'stopped'
            WHEN latest < window_start THEN 'pending'
            WHEN latest > window_end THEN 'expired'
            ELSE 'active' END AS status,
       as_of AS stopped_at,
       least(180, greatest(0, date_diff('second', as_of, window_end) // 60)) AS minutes_saved,
       match_day < timezone('UTC', latest)::DATE AND status <> 'active' AS retired
FROM timed
