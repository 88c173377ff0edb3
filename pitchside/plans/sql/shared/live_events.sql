-- The typed statements of live snapshots.
-- uses: typed_events
SELECT * FROM typed_events WHERE state = 'live'
