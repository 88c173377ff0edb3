-- uses: responses
WITH answers AS (
    SELECT response_id, request_key, status,
           json_extract_string(document, '$.choices[0].message.content') AS content,
           json_extract_string(document, '$.choices[0].message.refusal') AS refusal,
           CASE WHEN json_valid(content) THEN 'content'
                WHEN json_valid(refusal) THEN 'refusal' END AS taken_from,
           CASE taken_from WHEN 'content' THEN content WHEN 'refusal' THEN refusal END::JSON AS d
    FROM responses
    WHERE resource = 'reports'
), judged AS (
    SELECT *, CASE
        WHEN status <> 200 THEN 'http_error'
        WHEN taken_from IS NULL THEN 'no_document'
        WHEN list_count(list_filter(
                 json_type(d, ['$.match_title', '$.final_score', '$.match_date', '$.competition',
                               '$.season', '$.match_summary', '$.final_thoughts']),
                 lambda kind: kind = 'VARCHAR')) = 7
         AND json_type(d, '$.period_summaries') = 'ARRAY'
         AND json_type(d, '$.key_events') = 'ARRAY'
         AND json_array_length(d, '$.period_summaries') = len(list_filter(
                 json_extract(d, '$.period_summaries[*]'),
                 lambda p: json_type(p, '$.period') = 'VARCHAR'
                       AND json_type(p, '$.key_stats') = 'VARCHAR'
                       AND json_type(p, '$.commentary') = 'VARCHAR'))
         AND json_array_length(d, '$.key_events') = len(list_filter(
                 json_extract(d, '$.key_events[*]'),
                 lambda e: json_type(e, '$.minute') IN ('BIGINT', 'UBIGINT')
                       AND json_type(e, '$.half') IN ('BIGINT', 'UBIGINT')
                       AND json_type(e, '$.event_type') = 'VARCHAR'
                       AND json_type(e, '$.team_name') = 'VARCHAR'
                       AND json_type(e, '$.commentary') = 'VARCHAR'
                       AND coalesce(json_type(e, '$.player_name'), 'NULL') IN ('VARCHAR', 'NULL')
                       AND coalesce(json_type(e, '$.related_player_name'), 'NULL')
                           IN ('VARCHAR', 'NULL')))
        THEN 'ok' ELSE 'ill_formed' END AS outcome
    FROM answers
)
SELECT response_id, request_key::BIGINT AS match_id, outcome, taken_from,
       unnest(from_json(CASE WHEN outcome = 'ok' THEN d END, '{
           "match_title": "VARCHAR", "final_score": "VARCHAR", "match_date": "VARCHAR",
           "competition": "VARCHAR", "season": "VARCHAR", "match_summary": "VARCHAR",
           "final_thoughts": "VARCHAR",
           "period_summaries": [{"period": "VARCHAR", "key_stats": "VARCHAR",
                                 "commentary": "VARCHAR"}],
           "key_events": [{"minute": "INT", "half": "INT", "event_type": "VARCHAR",
                           "team_name": "VARCHAR", "player_name": "VARCHAR",
                           "related_player_name": "VARCHAR", "commentary": "VARCHAR"}]}'))
FROM judged
