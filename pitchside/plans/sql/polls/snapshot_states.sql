-- uses: snapshots
SELECT * EXCLUDE (statistics, events) FROM snapshots
