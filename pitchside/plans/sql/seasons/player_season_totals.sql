-- uses: corrected_events
WITH credits AS (
    SELECT match_id, player_id, event_type_id AS kind FROM corrected_events
    WHERE event_type_id IN (14, 16, 19, 20)
    UNION ALL
    SELECT match_id, related_player_id, 0 FROM corrected_events
    WHERE event_type_id = 14 AND related_player_id IS NOT NULL
)
SELECT season_id, player_id, count(*) FILTER (kind = 14) AS goals,
       count(*) FILTER (kind = 16) AS penalties, count(*) FILTER (kind = 0) AS assists,
       count(*) FILTER (kind = 19) AS yellow_cards, count(*) FILTER (kind = 20) AS red_cards,
       count(DISTINCT match_id) AS match_count
FROM credits JOIN (SELECT DISTINCT match_id, season_id FROM match_assignment) USING (match_id)
GROUP BY ALL
