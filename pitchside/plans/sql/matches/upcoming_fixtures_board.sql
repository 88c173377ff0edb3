-- uses: match_catalog
SELECT competition_name, match_id, count(*) OVER board AS games,
       row_number() OVER (board ORDER BY match_date NULLS LAST, match_id) AS position,
       match_date, home_team || ' vs ' || away_team AS label
FROM (
    SELECT DISTINCT competition_name, match_id, match_date, home_team, away_team
    FROM match_catalog ANTI JOIN match_minute_stats USING (match_id)
)
WINDOW board AS (PARTITION BY competition_name)
