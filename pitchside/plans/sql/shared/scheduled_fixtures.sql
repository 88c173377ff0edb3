-- The first listing of each match and day that can be scheduled.
-- uses: listed_fixtures
SELECT *, try_strptime(f.starting_at, '%Y-%m-%d %H:%M:%S') AS kick_off
FROM listed_fixtures
WHERE f.id IS NOT NULL AND len(f.participants) >= 2
  AND regexp_full_match(f.starting_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
  AND kick_off::DATE = timezone('UTC', fetched_at)::DATE + 1
QUALIFY row_number() OVER (PARTITION BY f.id, kick_off::DATE ORDER BY turn) = 1
