SELECT response_id, run_id, page,
  CASE WHEN body IS NULL THEN 'missing' WHEN NOT json_valid(body) THEN 'invalid json' ELSE 'not an array' END AS reason,
  CAST(coalesce(length(body), 0) AS BIGINT) AS body_chars
FROM api_responses
WHERE status_code = 200 AND NOT (CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END)
