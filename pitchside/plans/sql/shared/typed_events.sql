-- The statements whose type is in the sheet.
-- uses: statements
SELECT statements.*, lower(developer_name) AS type_name
FROM statements JOIN type_sheet ON type_id = event_type_id
