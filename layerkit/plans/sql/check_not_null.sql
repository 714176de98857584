SELECT 'NULLs' AS metric, 'id' AS column_or_keys, count(*) FILTER (WHERE id IS NULL) AS invalid_count, count(*) AS total_count, coalesce(count(*) FILTER (WHERE id IS NULL) / CAST(nullif(count(*), 0) AS DOUBLE) * 100, 0.0) AS pct_invalid FROM brewery_landing
UNION ALL
SELECT 'NULLs' AS metric, 'name' AS column_or_keys, count(*) FILTER (WHERE name IS NULL) AS invalid_count, count(*) AS total_count, coalesce(count(*) FILTER (WHERE name IS NULL) / CAST(nullif(count(*), 0) AS DOUBLE) * 100, 0.0) AS pct_invalid FROM brewery_landing
UNION ALL
SELECT 'NULLs' AS metric, 'brewery_type' AS column_or_keys, count(*) FILTER (WHERE brewery_type IS NULL) AS invalid_count, count(*) AS total_count, coalesce(count(*) FILTER (WHERE brewery_type IS NULL) / CAST(nullif(count(*), 0) AS DOUBLE) * 100, 0.0) AS pct_invalid FROM brewery_landing
UNION ALL
SELECT 'NULLs' AS metric, 'address_1' AS column_or_keys, count(*) FILTER (WHERE address_1 IS NULL) AS invalid_count, count(*) AS total_count, coalesce(count(*) FILTER (WHERE address_1 IS NULL) / CAST(nullif(count(*), 0) AS DOUBLE) * 100, 0.0) AS pct_invalid FROM brewery_landing
UNION ALL
SELECT 'NULLs' AS metric, 'address_2' AS column_or_keys, count(*) FILTER (WHERE address_2 IS NULL) AS invalid_count, count(*) AS total_count, coalesce(count(*) FILTER (WHERE address_2 IS NULL) / CAST(nullif(count(*), 0) AS DOUBLE) * 100, 0.0) AS pct_invalid FROM brewery_landing
UNION ALL
SELECT 'NULLs' AS metric, 'address_3' AS column_or_keys, count(*) FILTER (WHERE address_3 IS NULL) AS invalid_count, count(*) AS total_count, coalesce(count(*) FILTER (WHERE address_3 IS NULL) / CAST(nullif(count(*), 0) AS DOUBLE) * 100, 0.0) AS pct_invalid FROM brewery_landing
UNION ALL
SELECT 'NULLs' AS metric, 'city' AS column_or_keys, count(*) FILTER (WHERE city IS NULL) AS invalid_count, count(*) AS total_count, coalesce(count(*) FILTER (WHERE city IS NULL) / CAST(nullif(count(*), 0) AS DOUBLE) * 100, 0.0) AS pct_invalid FROM brewery_landing
UNION ALL
SELECT 'NULLs' AS metric, 'state_province' AS column_or_keys, count(*) FILTER (WHERE state_province IS NULL) AS invalid_count, count(*) AS total_count, coalesce(count(*) FILTER (WHERE state_province IS NULL) / CAST(nullif(count(*), 0) AS DOUBLE) * 100, 0.0) AS pct_invalid FROM brewery_landing
UNION ALL
SELECT 'NULLs' AS metric, 'postal_code' AS column_or_keys, count(*) FILTER (WHERE postal_code IS NULL) AS invalid_count, count(*) AS total_count, coalesce(count(*) FILTER (WHERE postal_code IS NULL) / CAST(nullif(count(*), 0) AS DOUBLE) * 100, 0.0) AS pct_invalid FROM brewery_landing
UNION ALL
SELECT 'NULLs' AS metric, 'country' AS column_or_keys, count(*) FILTER (WHERE country IS NULL) AS invalid_count, count(*) AS total_count, coalesce(count(*) FILTER (WHERE country IS NULL) / CAST(nullif(count(*), 0) AS DOUBLE) * 100, 0.0) AS pct_invalid FROM brewery_landing
UNION ALL
SELECT 'NULLs' AS metric, 'longitude' AS column_or_keys, count(*) FILTER (WHERE longitude IS NULL) AS invalid_count, count(*) AS total_count, coalesce(count(*) FILTER (WHERE longitude IS NULL) / CAST(nullif(count(*), 0) AS DOUBLE) * 100, 0.0) AS pct_invalid FROM brewery_landing
UNION ALL
SELECT 'NULLs' AS metric, 'latitude' AS column_or_keys, count(*) FILTER (WHERE latitude IS NULL) AS invalid_count, count(*) AS total_count, coalesce(count(*) FILTER (WHERE latitude IS NULL) / CAST(nullif(count(*), 0) AS DOUBLE) * 100, 0.0) AS pct_invalid FROM brewery_landing
UNION ALL
SELECT 'NULLs' AS metric, 'phone' AS column_or_keys, count(*) FILTER (WHERE phone IS NULL) AS invalid_count, count(*) AS total_count, coalesce(count(*) FILTER (WHERE phone IS NULL) / CAST(nullif(count(*), 0) AS DOUBLE) * 100, 0.0) AS pct_invalid FROM brewery_landing
UNION ALL
SELECT 'NULLs' AS metric, 'website_url' AS column_or_keys, count(*) FILTER (WHERE website_url IS NULL) AS invalid_count, count(*) AS total_count, coalesce(count(*) FILTER (WHERE website_url IS NULL) / CAST(nullif(count(*), 0) AS DOUBLE) * 100, 0.0) AS pct_invalid FROM brewery_landing
UNION ALL
SELECT 'NULLs' AS metric, 'state' AS column_or_keys, count(*) FILTER (WHERE state IS NULL) AS invalid_count, count(*) AS total_count, coalesce(count(*) FILTER (WHERE state IS NULL) / CAST(nullif(count(*), 0) AS DOUBLE) * 100, 0.0) AS pct_invalid FROM brewery_landing
UNION ALL
SELECT 'NULLs' AS metric, 'street' AS column_or_keys, count(*) FILTER (WHERE street IS NULL) AS invalid_count, count(*) AS total_count, coalesce(count(*) FILTER (WHERE street IS NULL) / CAST(nullif(count(*), 0) AS DOUBLE) * 100, 0.0) AS pct_invalid FROM brewery_landing
UNION ALL
SELECT 'NULLs' AS metric, 'ingestion_timestamp' AS column_or_keys, count(*) FILTER (WHERE ingestion_timestamp IS NULL) AS invalid_count, count(*) AS total_count, coalesce(count(*) FILTER (WHERE ingestion_timestamp IS NULL) / CAST(nullif(count(*), 0) AS DOUBLE) * 100, 0.0) AS pct_invalid FROM brewery_landing
UNION ALL
SELECT 'NULLs' AS metric, 'ingestion_date' AS column_or_keys, count(*) FILTER (WHERE ingestion_date IS NULL) AS invalid_count, count(*) AS total_count, coalesce(count(*) FILTER (WHERE ingestion_date IS NULL) / CAST(nullif(count(*), 0) AS DOUBLE) * 100, 0.0) AS pct_invalid FROM brewery_landing
