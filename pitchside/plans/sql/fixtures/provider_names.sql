-- uses: responses
SELECT resource, request_key::BIGINT AS entity_id, count(*) AS lookups,
       last(name ORDER BY fetched_at, response_id) FILTER (name IS NOT NULL) AS entity_name,
       CASE WHEN count(name) > 0 THEN NULL
            WHEN last(status ORDER BY fetched_at, response_id) <> 200 THEN 'bad_status'
            ELSE 'no_name' END AS error
FROM (SELECT *, json_extract_string(document, '$.data.name') AS name FROM responses)
WHERE resource IN ('leagues', 'seasons', 'teams')
GROUP BY 1, 2
