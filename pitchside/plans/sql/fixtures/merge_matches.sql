-- uses: seeded_fixtures
WITH merged AS (
    SELECT *, false AS is_new FROM football_match
    UNION ALL
    SELECT match_id, home_team_id, away_team_id, match_date, true
    FROM seeded_fixtures ANTI JOIN football_match USING (match_id)
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY turn) = 1
), assigned AS (
    SELECT match_id, competition_id, season_id FROM match_assignment
    UNION SELECT match_id, f.league_id, f.season_id FROM seeded_fixtures
)
SELECT *, (SELECT count(*) FROM assigned a WHERE a.match_id = m.match_id) AS assignments
FROM merged m
