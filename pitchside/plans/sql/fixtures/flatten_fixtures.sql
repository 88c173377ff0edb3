-- uses: listed_fixtures
SELECT response_id, position, f.id AS match_id, f.league_id, f.season_id,
       f.name AS fixture_name, f.starting_at AS start_time,
       one.id AS team_1_team_id, one.name AS team_1_name, one.short_code AS team_1_code,
       one.image_path AS team_1_image, one.meta.location AS team_1_location,
       two.id AS team_2_team_id, two.name AS team_2_name, two.short_code AS team_2_code,
       two.image_path AS team_2_image, two.meta.location AS team_2_location
FROM listed_fixtures
