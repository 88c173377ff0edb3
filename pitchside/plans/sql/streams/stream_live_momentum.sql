-- uses: snapshots, snapshot_minute_stats
WITH minutes AS (
    SELECT w.match_id, w.match_minute, poll_id,
           coalesce(attacks_home, 0) + 3 * coalesce(danger_attacks_home, 0) AS home_push,
           coalesce(attacks_away, 0) + 3 * coalesce(danger_attacks_away, 0) AS away_push,
           coalesce(shots_home, 0) AS home_shots, coalesce(shots_away, 0) AS away_shots
    FROM snapshot_minute_stats w JOIN snapshots USING (poll_id, position)
    WHERE w.half BETWEEN 1 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY w.match_id, w.match_minute ORDER BY w.half, fetched_at, poll_id, position) = 1
), changes AS (
    SELECT match_id, match_minute, poll_id,
           coalesce(COLUMNS('^((home|away)_.*)$') - lag(COLUMNS('^((home|away)_.*)$'))
                    OVER (PARTITION BY match_id ORDER BY match_minute), 0) AS '\1'
    FROM minutes
)
SELECT match_id, match_minute, poll_id,
       CASE WHEN count(*) OVER five = 5
            THEN sum(home_push) OVER five + 2 * home_shots END::BIGINT AS home_activity,
       CASE WHEN count(*) OVER five = 5
            THEN sum(away_push) OVER five + 2 * away_shots END::BIGINT AS away_activity,
       home_activity - away_activity AS momentum
FROM changes
WINDOW five AS (PARTITION BY match_id ORDER BY match_minute ROWS 4 PRECEDING)
