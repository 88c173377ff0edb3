-- uses: fact_totals
SELECT match_id, match_day, kept.stats_rows, event_rows, link_rows, kept.statistic_total,
       bool_or(kept.stats_rows < earlier.stats_rows) OVER (PARTITION BY match_day) AS is_revised
FROM fact_totals earlier
JOIN (
    SELECT match_id, count(*) AS stats_rows,
           coalesce(sum(list_sum(list_value(*COLUMNS('_(home|away)$')))), 0)::BIGINT
               AS statistic_total
    FROM (SELECT DISTINCT * EXCLUDE (match_minute_stats_id) FROM match_minute_stats)
    GROUP BY match_id
) kept USING (match_id)
