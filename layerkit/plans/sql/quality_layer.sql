WITH c AS (@clean_rows@),
r AS (
SELECT 'duplicates' AS metric, 'id' AS column_or_keys, (SELECT count(*) FROM (SELECT id FROM c GROUP BY id HAVING count(*) > 1) d) AS invalid_count, (SELECT count(*) FROM c) AS total_count
UNION ALL SELECT 'NULLs', 'id', (SELECT count(*) FROM c WHERE id IS NULL), (SELECT count(*) FROM c)
UNION ALL SELECT 'NULLs', 'name', (SELECT count(*) FROM c WHERE name IS NULL), (SELECT count(*) FROM c)
UNION ALL SELECT 'NULLs', 'country', (SELECT count(*) FROM c WHERE country IS NULL), (SELECT count(*) FROM c)
UNION ALL SELECT 'NULLs', 'state', (SELECT count(*) FROM c WHERE state IS NULL), (SELECT count(*) FROM c)
UNION ALL SELECT 'NULLs', 'brewery_type', (SELECT count(*) FROM c WHERE brewery_type IS NULL), (SELECT count(*) FROM c)
)
SELECT metric, column_or_keys, invalid_count, total_count, coalesce(CAST(invalid_count AS DOUBLE) / nullif(total_count, 0) * 100, 0.0) AS pct_invalid,
  'silver' AS datalake_layer, DATE '@run_date@' AS created_at
FROM r
