-- uses: polls, snapshots
SELECT poll_id, match_id, fetched_at, status, reason,
       CASE WHEN status <> 200 THEN 'http_error'
            WHEN body IS NULL OR regexp_full_match(body, '\s*(\{\s*\})?\s*') THEN 'empty_body'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN NOT list_contains(json_keys(document), 'data') THEN 'missing_data'
            WHEN json_type(document, '$.data') IN ('OBJECT', 'ARRAY') THEN 'ok'
            ELSE 'bad_data' END AS outcome,
       (SELECT count(*) FROM snapshots s WHERE s.poll_id = p.poll_id)::INT AS snapshots
FROM polls p
