SELECT time_bucket(INTERVAL 1 HOUR, requested_at) AS window_start, count(*) AS attempts,
  count(*) FILTER (WHERE status_code IS NULL OR status_code <> 200) AS failed,
  count(*) FILTER (WHERE status_code IS NULL) AS timeouts,
  (count(*) FILTER (WHERE status_code IS NULL OR status_code <> 200)) / count(*) AS failure_rate
FROM api_responses GROUP BY 1
