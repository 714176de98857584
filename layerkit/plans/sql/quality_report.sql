SELECT 'duplicates' AS metric, 'run_id,page' AS column_or_keys, count(*) FILTER (WHERE n > 1) AS invalid_count, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_count, coalesce(count(*) FILTER (WHERE n > 1) / CAST(nullif(sum(n), 0) AS DOUBLE) * 100, 0.0) AS pct_invalid FROM (SELECT count(*) AS n FROM api_responses GROUP BY run_id, page) k
UNION ALL
SELECT 'NULLs', 'received_at', count(*) FILTER (WHERE received_at IS NULL), count(*), coalesce(count(*) FILTER (WHERE received_at IS NULL) / CAST(nullif(count(*), 0) AS DOUBLE) * 100, 0.0) FROM api_responses
UNION ALL
SELECT 'NULLs', 'status_code', count(*) FILTER (WHERE status_code IS NULL), count(*), coalesce(count(*) FILTER (WHERE status_code IS NULL) / CAST(nullif(count(*), 0) AS DOUBLE) * 100, 0.0) FROM api_responses
UNION ALL
SELECT 'NULLs', 'body', count(*) FILTER (WHERE body IS NULL), count(*), coalesce(count(*) FILTER (WHERE body IS NULL) / CAST(nullif(count(*), 0) AS DOUBLE) * 100, 0.0) FROM api_responses
