-- The stored name of each entity, under the provider's resource.
SELECT 'leagues' AS resource, competition_id AS entity_id, competition_name AS stored_name
FROM competition
UNION ALL SELECT 'seasons', season_id, season_name FROM season
UNION ALL SELECT 'teams', team_id, team_name FROM team
