-- uses: listed_fixtures, validate_fixtures, resolve_dimensions
WITH judged AS (
    SELECT response_id, position, match_id, turn, f.league_id AS league, f.season_id AS season,
           CASE WHEN error IS NOT NULL THEN error
                WHEN c.resolved_name IS NULL THEN 'unknown_competition'
                WHEN s.resolved_name IS NULL THEN 'unknown_season'
                WHEN h.resolved_name IS NULL THEN 'unknown_home_team'
                WHEN a.resolved_name IS NULL THEN 'unknown_away_team'
                WHEN (c.needs_insert AND length(c.resolved_name) > 50)
                  OR (s.needs_insert AND length(s.resolved_name) > 50)
                  OR (h.needs_insert AND length(h.resolved_name) > 50)
                  OR (a.needs_insert AND length(a.resolved_name) > 50)
                  OR length(one.short_code) > 10 OR length(two.short_code) > 10 THEN 'too_long'
                ELSE 'seeded' END AS outcome
    FROM listed_fixtures JOIN validate_fixtures USING (response_id, position)
    LEFT JOIN resolve_dimensions c ON c.resource = 'leagues' AND c.entity_id = f.league_id
    LEFT JOIN resolve_dimensions s ON s.resource = 'seasons' AND s.entity_id = f.season_id
    LEFT JOIN resolve_dimensions h ON h.resource = 'teams' AND h.entity_id = home_team_id
    LEFT JOIN resolve_dimensions a ON a.resource = 'teams' AND a.entity_id = away_team_id
)
SELECT response_id, position, match_id, outcome,
       outcome = 'seeded'
           AND row_number() OVER (PARTITION BY outcome, match_id ORDER BY turn) = 1
           AND match_id NOT IN (SELECT match_id FROM football_match) AS match_added,
       outcome = 'seeded'
           AND row_number() OVER (PARTITION BY outcome, match_id, league, season ORDER BY turn) = 1
           AND NOT EXISTS (
               SELECT 1 FROM match_assignment m
               WHERE m.match_id = j.match_id AND competition_id = league AND season_id = j.season)
           AS assignment_added
FROM judged j
