-- Attempts with status 200 whose body is a valid JSON array, with the array length.
SELECT response_id, run_id, page, attempt, requested_at, body, CAST(json_array_length(body) AS INTEGER) AS n
FROM api_responses
WHERE status_code = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
