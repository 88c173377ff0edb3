-- Alerts are worded as stated here when polls arrive in order or in one batch.
-- uses: new_goals
SELECT match_event_id, match_id, 'Goal scored!' AS subject, minute, player_name, team_id, message
FROM new_goals
