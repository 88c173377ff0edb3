-- uses: polls
SELECT poll_id, match_id, timezone('UTC', fetched_at)::DATE AS fetch_date,
       row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, poll_id) AS poll_number,
       CASE WHEN status <> 200 THEN 'error'
            WHEN json_type(document, '$.data') IN ('OBJECT', 'ARRAY') THEN 'payload'
            ELSE 'unusable' END AS kind,
       epoch_us(fetched_at) / 1e6 AS request_timestamp,
       CASE kind
           WHEN 'error' THEN 'error,reason,status,timestamp'
           WHEN 'payload' THEN array_to_string(list_sort(list_filter(
               json_keys(document), lambda k: k NOT IN ('subscription', 'timezone'))), ',')
       END AS top_keys
FROM polls
