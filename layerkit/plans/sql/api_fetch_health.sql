SELECT f.run_id,
  count(a.response_id) AS attempts,
  count(a.response_id) FILTER (WHERE a.status_code IS NULL OR a.status_code <> 200) AS failed,
  count(a.response_id) FILTER (WHERE a.status_code IS NULL) AS timeouts,
  coalesce(any_value(u.usable_pages), 0) AS usable_pages,
  coalesce(any_value(u.empty_pages), 0) AS empty_pages,
  avg((epoch_us(a.received_at) - epoch_us(a.requested_at)) / 1000.0) AS mean_latency_ms
FROM fetch_runs f
LEFT JOIN api_responses a USING (run_id)
LEFT JOIN (
  SELECT run_id, count(*) AS usable_pages, count(*) FILTER (WHERE n = 0) AS empty_pages FROM (
    SELECT run_id, page, arg_max(n, (attempt, response_id)) AS n FROM (@usable_attempts@) u GROUP BY run_id, page
  ) c GROUP BY run_id
) u ON u.run_id = f.run_id
GROUP BY f.run_id
