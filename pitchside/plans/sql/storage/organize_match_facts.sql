-- uses: fact_totals, sql_selected_match_stats
WITH latest AS (
    SELECT * FROM fact_totals SEMI JOIN sql_selected_match_stats USING (match_id)
), busiest AS (
    SELECT season_id FROM match_assignment SEMI JOIN fact_totals USING (match_id)
    GROUP BY season_id
    ORDER BY count(DISTINCT match_id) DESC, season_id
    LIMIT 1
)
SELECT 'all' AS request, * FROM fact_totals
UNION ALL
SELECT 'match', * FROM latest
UNION ALL
SELECT 'day', t.* FROM fact_totals t
JOIN latest ON t.match_day IS NOT DISTINCT FROM latest.match_day
UNION ALL
SELECT 'season', * FROM fact_totals
WHERE match_id IN (SELECT match_id FROM match_assignment JOIN busiest USING (season_id))
