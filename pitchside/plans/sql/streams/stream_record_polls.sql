-- uses: archive_polls, snapshots
SELECT fetch_date, coalesce('match_' || match_id, 'search') AS recording,
       count(*) FILTER (kind = 'payload') AS payloads,
       count(*) FILTER (kind = 'error') AS errors,
       count(*) FILTER (kind = 'unusable') AS unusable,
       coalesce(sum(held), 0)::BIGINT AS snapshots,
       floor(min(request_timestamp))::BIGINT AS first_second,
       floor(max(request_timestamp))::BIGINT AS last_second
FROM archive_polls
LEFT JOIN (SELECT poll_id, count(*) AS held FROM snapshots GROUP BY poll_id) USING (poll_id)
GROUP BY ALL
