-- uses: listed_fixtures, stored_names, provider_names
WITH mentions AS (
    SELECT turn, 'leagues' AS resource, f.league_id AS entity_id FROM listed_fixtures
    UNION SELECT turn, 'seasons', f.season_id FROM listed_fixtures
    UNION SELECT turn, 'teams', one.id FROM listed_fixtures
    UNION SELECT turn, 'teams', two.id FROM listed_fixtures
)
SELECT resource, entity_id, fixtures, stored_name,
       stored_name IS NULL OR stored_name = '' AS needs_insert,
       CASE WHEN needs_insert THEN entity_name ELSE stored_name END AS resolved_name
FROM (SELECT resource, entity_id, count(*) AS fixtures FROM mentions GROUP BY ALL)
LEFT JOIN stored_names USING (resource, entity_id)
LEFT JOIN provider_names USING (resource, entity_id)
WHERE entity_id IS NOT NULL
