-- uses: timeline_values
WITH compared AS (
    SELECT *,
           CASE WHEN home_value + away_value > 0 THEN home_value + away_value ELSE 1 END AS total,
           CASE WHEN statistic = 'possession' THEN '%' ELSE '' END AS unit
    FROM timeline_values
    WHERE statistic IN ('possession', 'shots', 'attacks', 'corners', 'fouls')
)
SELECT n.match_id, n.match_minute, n.statistic, n.home_value, n.away_value,
       n.home_value - b.home_value AS home_change, n.away_value - b.away_value AS away_change,
       n.home_value / n.total AS home_proportion, n.away_value / n.total AS away_proportion,
       n.home_value || n.unit AS home_text, n.away_value || n.unit AS away_text
FROM compared n
LEFT JOIN compared b
    ON b.match_id = n.match_id AND b.statistic = n.statistic AND b.match_minute = n.match_minute - 1
