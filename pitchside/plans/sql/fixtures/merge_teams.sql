-- uses: seeded_fixtures, provider_names
SELECT *, false AS is_new FROM team
UNION ALL
SELECT p.id, entity_name, p.short_code, p.image_path, true
FROM (SELECT turn, unnest([one, two]) AS p FROM seeded_fixtures)
JOIN provider_names ON resource = 'teams' AND entity_id = p.id
WHERE p.id NOT IN (SELECT team_id FROM team)
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY turn, p.meta.location = 'away') = 1
