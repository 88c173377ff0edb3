SELECT type_id, lower(developer_name) AS statistic_name,
       type_id IN (10, 14, 15, 16, 17, 18, 19, 20) AS is_event_type
FROM type_sheet
