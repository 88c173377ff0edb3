-- uses: scheduled_fixtures
SELECT f.id AS match_id, kick_off::DATE AS match_day,
       'football-' || f.id AS schedule_name,
       'football-' || match_day || '-fixtures' AS group_name,
       timezone('UTC', kick_off) AS window_start,
       timezone('UTC', kick_off + INTERVAL 3 HOUR) AS window_end,
       'Schedule for fixture: ' || f.name AS description
FROM scheduled_fixtures
