-- The stats table after a load, with the columns that reports quote.
-- uses: accepted_snapshots
SELECT match_minute_stats_id, match_id, match_minute, half, shots_home, shots_away, possession_home
FROM match_minute_stats
UNION ALL
SELECT (SELECT coalesce(max(match_minute_stats_id), 0) FROM match_minute_stats)
           + row_number() OVER (ORDER BY fetched_at, poll_id, position),
       match_id, match_minute, half, shots_home, shots_away, possession_home
FROM accepted_snapshots
