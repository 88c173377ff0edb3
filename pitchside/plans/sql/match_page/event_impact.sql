-- uses: credited_events, event_names, match_momentum
WITH around AS (
    SELECT match_event_id, type_name,
           avg(if(team_id = home_team_id, momentum, -momentum))
               FILTER (e.match_minute - m.match_minute BETWEEN 1 AND 10) AS earlier,
           avg(if(team_id = home_team_id, momentum, -momentum))
               FILTER (m.match_minute - e.match_minute BETWEEN 1 AND 10) AS later
    FROM credited_events e NATURAL JOIN event_names
    JOIN football_match USING (match_id)
    JOIN match_momentum m USING (match_id)
    WHERE home_team_id <> away_team_id AND team_id IN (home_team_id, away_team_id)
    GROUP BY ALL
)
SELECT type_name, count(*) AS event_count,
       count(*) FILTER (earlier > 0) / count(*) AS on_top_before,
       count(*) FILTER (later > 0) / count(*) AS on_top_after,
       count(*) FILTER (later > earlier) / count(*) AS improved
FROM around
WHERE earlier IS NOT NULL AND later IS NOT NULL
GROUP BY type_name
