-- The live snapshots that break none of their own rules, as wide rows.
-- uses: snapshots, snapshot_minute_stats, check_load_constraints
SELECT w.*, s.fetched_at
FROM snapshot_minute_stats w JOIN snapshots s USING (poll_id, position)
WHERE (poll_id, position) NOT IN (
    SELECT (poll_id, position) FROM check_load_constraints WHERE entry = 0)
