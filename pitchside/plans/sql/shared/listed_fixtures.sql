-- Each fixture as `f`, with its keys and its first two teams, numbered in feed order by `turn`.
-- uses: responses
WITH items AS (
    SELECT response_id, fetched_at,
           generate_subscripts(json_extract(document, '$.data[*]'), 1)::INT AS position,
           unnest(json_extract(document, '$.data[*]')) AS item
    FROM responses
    WHERE resource = 'fixtures'
), typed AS (
    SELECT response_id, position, fetched_at, json_keys(item) AS keys,
           from_json(item, '{
               "id": "BIGINT", "league_id": "BIGINT", "season_id": "BIGINT", "name": "VARCHAR",
               "starting_at": "VARCHAR",
               "participants": [{"id": "BIGINT", "name": "VARCHAR", "short_code": "VARCHAR",
                                 "image_path": "VARCHAR", "meta": {"location": "VARCHAR"}}]}') AS f
    FROM items
)
SELECT *, f.participants[1] AS one, f.participants[2] AS two,
       row_number() OVER (ORDER BY fetched_at, response_id, position) AS turn
FROM typed
