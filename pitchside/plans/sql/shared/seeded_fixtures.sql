-- The fixtures that are seeded.
-- uses: listed_fixtures, validate_fixtures, seed_master_data
SELECT l.*, v.match_id, v.match_date, v.home_team_id, v.away_team_id
FROM listed_fixtures l
JOIN validate_fixtures v USING (response_id, position)
JOIN seed_master_data s USING (response_id, position)
WHERE s.outcome = 'seeded'
