-- uses: stream_schedule_attendance
-- The heartbeat is five minutes behind the clock, and a report waits five minutes for late polls.
SELECT match_id, match_day, window_start, window_start + INTERVAL 3 HOUR AS window_end
FROM stream_schedule_attendance
WHERE poll_id IS NULL
  AND window_start + INTERVAL 3 HOUR + INTERVAL 5 MINUTE
      < (SELECT greatest(max(fetched_at), now() - INTERVAL 5 MINUTE) FROM poll_response)
