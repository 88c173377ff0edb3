-- uses: snapshots, snapshot_statistics
WITH renamed AS (
    SELECT poll_id, position, stat_value,
           CASE statistic_name[:-6]
               WHEN 'shots_total' THEN 'shots'
               WHEN 'dangerous_attacks' THEN 'danger_attacks'
               WHEN 'shots_insidebox' THEN 'shots_inside'
               WHEN 'shots_outsidebox' THEN 'shots_outside'
               WHEN 'ball_possession' THEN 'possession'
               ELSE statistic_name[:-6] END || statistic_name[-5:] AS name
    FROM snapshot_statistics
), means AS (
    SELECT poll_id, position, match_id, half, match_minute, name,
           try_cast(round(avg(stat_value)) AS BIGINT) AS mean
    FROM snapshots LEFT JOIN renamed USING (poll_id, position)
    WHERE state = 'live'
    GROUP BY ALL
)
SELECT * FROM means PIVOT (max(mean) FOR name IN (
    'possession_home', 'shots_home', 'shots_away', 'shots_on_target_home', 'shots_on_target_away',
    'fouls_home', 'fouls_away', 'corners_home', 'corners_away', 'tackles_home', 'tackles_away',
    'attacks_home', 'attacks_away', 'danger_attacks_home', 'danger_attacks_away',
    'shots_outside_home', 'shots_outside_away', 'shots_inside_home', 'shots_inside_away',
    'hit_woodwork_home', 'hit_woodwork_away', 'passes_home', 'passes_away',
    'successful_passes_home', 'successful_passes_away', 'key_passes_home', 'key_passes_away',
    'saves_home', 'saves_away', 'big_chances_created_home', 'big_chances_created_away',
    'big_chances_missed_home', 'big_chances_missed_away', 'successful_dribbles_home',
    'successful_dribbles_away', 'dribbled_attempts_home', 'dribbled_attempts_away',
    'duels_won_home', 'duels_won_away', 'free_kicks_home', 'free_kicks_away',
    'interceptions_home', 'interceptions_away', 'offsides_home', 'offsides_away',
    'shots_blocked_home', 'shots_blocked_away', 'successful_headers_home',
    'successful_headers_away', 'total_crosses_home', 'total_crosses_away'))
