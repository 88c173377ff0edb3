-- uses: listed_fixtures, validate_fixtures
WITH latest AS (
    SELECT match_id, response_id, match_date AS listed_date
    FROM validate_fixtures JOIN listed_fixtures USING (response_id, position)
    WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY turn DESC) = 1
)
SELECT match_id, response_id, match_date AS stored_date, listed_date,
       trunc((epoch_us(listed_date) - epoch_us(match_date)) / 60e6)::BIGINT AS shift_minutes
FROM latest JOIN football_match USING (match_id)
WHERE listed_date IS DISTINCT FROM match_date
