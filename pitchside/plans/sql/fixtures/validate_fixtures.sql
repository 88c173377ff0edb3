-- uses: listed_fixtures
WITH parts AS (
    SELECT *,
           regexp_extract(
               f.starting_at,
               '^(\d{4}-\d\d-\d\d)(?:[ T]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?'
               || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
               ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) AS t,
           list_filter([one, two], lambda p: p.meta.location = 'home')[1] AS home,
           list_filter([one, two], lambda p: p.meta.location = 'away')[1] AS away
    FROM listed_fixtures
), judged AS (
    SELECT *,
           timezone('UTC', try_cast(t.day AS TIMESTAMP)
               + to_hours(('0' || t.h)::INT) + to_minutes(('0' || t.m)::INT)
               + to_microseconds(('0' || t.s || rpad(t.fraction, 6, '0'))::BIGINT)
               - to_hours((t.sign || '0' || t.zone_h)::INT)
               - to_minutes((t.sign || '0' || t.zone_m)::INT)) AS kick_off,
           CASE WHEN NOT list_contains(keys, 'id') THEN 'missing_match_id'
                WHEN NOT list_contains(keys, 'league_id') THEN 'missing_league_id'
                WHEN NOT list_contains(keys, 'season_id') THEN 'missing_season_id'
                WHEN NOT list_contains(keys, 'starting_at') THEN 'missing_start_time'
                WHEN NOT list_contains(keys, 'participants') THEN 'missing_team_data'
                WHEN kick_off IS NULL THEN 'bad_start_time'
                WHEN coalesce(len(f.participants), 0) < 2 THEN 'not_two_teams'
                WHEN home IS NULL THEN 'no_home_team'
                WHEN away IS NULL THEN 'no_away_team'
                WHEN list_count([f.id, f.league_id, f.season_id, one.id, two.id]) < 5
                THEN 'null_id' END AS error
    FROM parts
)
SELECT response_id, position, f.id AS match_id, error,
       CASE WHEN error IS NULL THEN kick_off END AS match_date,
       CASE WHEN error IS NULL THEN home.id END AS home_team_id,
       CASE WHEN error IS NULL THEN away.id END AS away_team_id
FROM judged
