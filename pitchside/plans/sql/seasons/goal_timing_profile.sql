-- uses: goals
WITH banded AS (
    SELECT match_id, unnest(['all', CASE
        WHEN match_minute >= 91 THEN '91+'
        WHEN match_minute >= 0 THEN ['0-15', '16-30', '31-45', '46-60', '61-75', '76-90']
                                    [greatest(1, ceil(match_minute / 15)::INT)]
        ELSE 'unknown' END]) AS band
    FROM goals
), scopes AS (
    SELECT match_id, competition_id FROM match_assignment
    UNION SELECT match_id, -1 FROM football_match
)
SELECT competition_id, band, count(*) AS goals, count(DISTINCT match_id) AS match_count,
       count(*) / sum(count(*) FILTER (band = 'all')) OVER (PARTITION BY competition_id) AS share
FROM banded JOIN scopes USING (match_id)
GROUP BY competition_id, band
