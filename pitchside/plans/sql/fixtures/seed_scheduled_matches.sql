-- uses: scheduled_fixtures, seed_master_data
SELECT response_id, position, match_id, outcome,
       outcome = 'seeded'
           AND row_number() OVER (PARTITION BY outcome, match_id ORDER BY turn) = 1
           AND match_id NOT IN (SELECT match_id FROM football_match) AS match_added,
       outcome = 'seeded'
           AND row_number() OVER (
               PARTITION BY outcome, match_id, f.league_id, f.season_id ORDER BY turn) = 1
           AND (match_id, f.league_id, f.season_id) NOT IN (
               SELECT (match_id, competition_id, season_id) FROM match_assignment)
           AS assignment_added
FROM scheduled_fixtures JOIN seed_master_data USING (response_id, position)
