-- The columns of render_reports but its document.
-- uses: parse_reports
SELECT response_id, match_id, competition || ' - ' || season AS subtitle,
       list_transform(key_events, lambda e: concat(
           e.minute, ''' H', e.half, ' ', upper(e.event_type[1]), lower(e.event_type[2:]), ' ',
           e.team_name, ' - ' || nullif(e.player_name, ''),
           ' (' || nullif(e.related_player_name, '') || ')')) AS event_lines
FROM parse_reports
WHERE outcome = 'ok'
