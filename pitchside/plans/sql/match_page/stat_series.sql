-- uses: timeline_values
SELECT * FROM timeline_values
WHERE statistic IN ('shots', 'attacks', 'possession', 'corners', 'fouls', 'saves')
