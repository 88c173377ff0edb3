-- uses: match_catalog
SELECT *, count(*) OVER choice AS meetings,
       row_number() OVER (choice ORDER BY match_date NULLS LAST, match_id) AS meeting_number
FROM (
    SELECT DISTINCT season_name, competition_name, home_team, away_team, match_id, match_date
    FROM match_catalog
)
WINDOW choice AS (PARTITION BY season_name, competition_name, home_team, away_team)
