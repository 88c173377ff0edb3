-- uses: corrected_events
SELECT competition_id, season_id, player_id, player_name, count(*) AS goals,
       (row_number() OVER (
           PARTITION BY competition_id, season_id ORDER BY count(*) DESC, player_id))::INT AS place
FROM corrected_events
JOIN (SELECT DISTINCT match_id, competition_id, season_id FROM match_assignment) USING (match_id)
JOIN player USING (player_id)
WHERE event_type_id = 14
GROUP BY competition_id, season_id, player_id, player_name
QUALIFY place <= 10
