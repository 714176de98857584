SELECT run_id, page, count(*) AS attempts, CAST(arg_max_null(status_code, (attempt, response_id)) AS INTEGER) AS last_status,
  bool_or(status_code = 200 AND NOT (CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END)) AS truncated,
  count(*) >= 3 AS gave_up
FROM api_responses
GROUP BY run_id, page
HAVING NOT bool_or(status_code = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END)
