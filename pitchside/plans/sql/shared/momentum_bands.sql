-- The profiles that similar_matches compares, with one row per band.
-- uses: match_momentum
SELECT match_id, ceil(match_minute / 10) AS band, avg(momentum) AS mean
FROM match_momentum
WHERE match_minute BETWEEN 1 AND 90
GROUP BY ALL
