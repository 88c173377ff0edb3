-- uses: fact_totals, accepted_snapshots, loaded_stats, loaded_events, loaded_links
SELECT match_id, timezone('UTC', match_date)::DATE AS match_day,
       (SELECT count(*) FROM loaded_stats WHERE match_id = m.match_id) AS stats_rows,
       (SELECT count(*) FROM loaded_events WHERE match_id = m.match_id) AS event_rows,
       (SELECT count(*) FROM loaded_events JOIN loaded_links USING (match_event_id)
        WHERE match_id = m.match_id) AS link_rows,
       (coalesce(statistic_total, 0) + coalesce(added, 0))::BIGINT AS statistic_total
FROM football_match m
JOIN (
    SELECT match_id, sum(list_sum(list_value(*COLUMNS('_(home|away)$')))) AS added
    FROM accepted_snapshots
    GROUP BY match_id
) USING (match_id)
LEFT JOIN fact_totals USING (match_id)
