-- uses: fact_totals, match_catalog
WITH busiest AS (
    SELECT home_team FROM match_catalog SEMI JOIN fact_totals USING (match_id)
    GROUP BY home_team
    ORDER BY count(DISTINCT match_id) DESC, home_team
    LIMIT 1
)
SELECT * FROM fact_totals
WHERE match_id IN (SELECT match_id FROM match_catalog JOIN busiest USING (home_team))
