-- uses: match_events, match_info
SELECT match_event_id, player_id, match_id,
       row_number() OVER (
           PARTITION BY match_id ORDER BY match_minute NULLS LAST, match_event_id, player_id)
           AS position,
       match_minute,
       CASE WHEN team_id = home_team_id THEN home_team_name
            WHEN team_id = away_team_id THEN away_team_name END AS team_name,
       concat_ws(' | ', match_minute, upper(type_name[1]) || type_name[2:], player_name, team_name)
           AS label
FROM match_events JOIN match_info USING (match_id)
WHERE event_type_id <> 18
