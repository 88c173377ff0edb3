-- The columns of publish_match_reports but its document.
-- uses: responses, parse_reports
WITH published AS (
    SELECT match_id, response_id, match_title, final_score,
           'reports/match_' || match_id || '_report.html' AS path
    FROM parse_reports JOIN responses USING (response_id)
    SEMI JOIN match_assignment USING (match_id)
    WHERE outcome = 'ok'
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT match_id,
       CASE WHEN match_id NOT IN (SELECT match_id FROM match_assignment) THEN 'unknown_match'
            WHEN path IS NULL THEN 'no_valid_report'
            ELSE 'published' END AS outcome,
       response_id, match_title, final_score, path
FROM (SELECT DISTINCT match_id FROM parse_reports) LEFT JOIN published USING (match_id)
