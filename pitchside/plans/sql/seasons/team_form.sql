-- uses: team_results
WITH numbered AS (
    SELECT *, ['L', 'D', 'W'][sign(scored - conceded) + 2] AS result,
           row_number() OVER (PARTITION BY team_id ORDER BY match_date, match_id) AS number
    FROM team_results
    WHERE match_date IS NOT NULL
)
SELECT team_id, match_id, match_date, result,
       array_to_string(list(result) OVER (history ROWS 4 PRECEDING), '') AS form,
       (sum(CASE result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END)
           OVER (history ROWS 4 PRECEDING))::INT AS form_points,
       number - coalesce(max(number) FILTER (result = 'L') OVER history, 0) AS unbeaten_run
FROM numbered
WINDOW history AS (PARTITION BY team_id ORDER BY number)
