SELECT 'duplicates' AS metric, 'id,ingestion_date' AS column_or_keys,
  count(*) FILTER (WHERE n > 1) AS invalid_count, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_count,
  coalesce(count(*) FILTER (WHERE n > 1) / CAST(nullif(sum(n), 0) AS DOUBLE) * 100, 0.0) AS pct_invalid
FROM (SELECT count(*) AS n FROM brewery_landing GROUP BY id, ingestion_date) k
