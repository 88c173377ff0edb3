-- uses: goals, match_momentum
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY match_minute)
              - row_number() OVER (PARTITION BY match_id, sign(momentum) ORDER BY match_minute)
              AS run
    FROM match_momentum
), spells AS (
    SELECT match_id, min(match_minute) AS start_minute, max(match_minute) AS end_minute,
           CASE WHEN momentum > 0 THEN 'home' ELSE 'away' END AS side,
           count(*) AS row_count, max(abs(momentum)) AS peak
    FROM runs
    WHERE momentum <> 0
    GROUP BY match_id, side, run
    HAVING count(*) >= 5
)
SELECT *, (
    SELECT count(*) FROM goals g
    WHERE g.match_id = s.match_id AND match_minute BETWEEN start_minute AND end_minute
      AND team_id = CASE side WHEN 'home' THEN home_team_id ELSE away_team_id END) AS goals
FROM spells s
