SELECT f.run_id, f.status, count(u.ms) AS usable_attempts, quantile_cont(u.ms, 0.5) AS p50_latency_ms, quantile_cont(u.ms, 0.95) AS p95_latency_ms
FROM fetch_runs f LEFT JOIN (
  SELECT u.run_id, (epoch_us(a.received_at) - epoch_us(a.requested_at)) / 1000.0 AS ms FROM (@usable_attempts@) u JOIN api_responses a USING (response_id)
) u ON u.run_id = f.run_id
GROUP BY f.run_id, f.status
