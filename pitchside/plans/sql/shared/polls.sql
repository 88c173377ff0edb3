-- Each poll once, with its body as JSON if it succeeded and the body is valid.
SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body END::JSON AS document
FROM (SELECT DISTINCT * FROM poll_response)
