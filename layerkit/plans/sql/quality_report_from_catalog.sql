WITH checks AS (
  SELECT check_id, layer, metric, columns FROM quality_checks WHERE enabled AND len(columns) > 0
),
bronze AS (SELECT * FROM brewery_landing),
silver AS (@clean_rows@),
gold AS (@aggregate_rows@),
null_counts AS (
  SELECT 'bronze' AS layer, c AS col,
    (SELECT count(*) FROM bronze) AS total,
    CASE c WHEN 'id' THEN (SELECT count(*) FROM bronze WHERE id IS NULL)
           WHEN 'website_url' THEN (SELECT count(*) FROM bronze WHERE website_url IS NULL)
           WHEN 'postal_code' THEN (SELECT count(*) FROM bronze WHERE postal_code IS NULL) END AS nulls
  FROM (VALUES ('id'), ('website_url'), ('postal_code')) t(c)
  UNION ALL
  SELECT 'silver', c, (SELECT count(*) FROM silver),
    CASE c WHEN 'id' THEN (SELECT count(*) FROM silver WHERE id IS NULL)
           WHEN 'name' THEN (SELECT count(*) FROM silver WHERE name IS NULL)
           WHEN 'country' THEN (SELECT count(*) FROM silver WHERE country IS NULL)
           WHEN 'state' THEN (SELECT count(*) FROM silver WHERE state IS NULL)
           WHEN 'brewery_type' THEN (SELECT count(*) FROM silver WHERE brewery_type IS NULL) END
  FROM (VALUES ('id'), ('name'), ('country'), ('state'), ('brewery_type')) t(c)
),
dups AS (
  SELECT 'silver' AS layer, 'id' AS keys, (SELECT count(*) FROM (SELECT 1 FROM silver GROUP BY id HAVING count(*) > 1) x) AS invalid, (SELECT count(*) FROM silver) AS total
  UNION ALL SELECT 'bronze', 'id,ingestion_date', (SELECT count(*) FROM (SELECT 1 FROM bronze GROUP BY id, ingestion_date HAVING count(*) > 1) x), (SELECT count(*) FROM bronze)
  UNION ALL SELECT 'silver', 'name,city,state', (SELECT count(*) FROM (SELECT 1 FROM silver GROUP BY name, city, state HAVING count(*) > 1) x), (SELECT count(*) FROM silver)
  UNION ALL SELECT 'gold', 'brewery_type,country,state,city', (SELECT count(*) FROM (SELECT 1 FROM gold GROUP BY brewery_type, country, state, city HAVING count(*) > 1) x), (SELECT count(*) FROM gold)
  UNION ALL SELECT 'bronze', 'id,ingestion_timestamp', (SELECT count(*) FROM (SELECT 1 FROM bronze GROUP BY id, ingestion_timestamp HAVING count(*) > 1) x), (SELECT count(*) FROM bronze)
),
r AS (
  SELECT k.check_id, k.metric, n.col AS column_or_keys, n.nulls AS invalid_count, n.total AS total_count, k.layer
  FROM checks k JOIN null_counts n ON n.layer = k.layer AND list_contains(k.columns, n.col) WHERE k.metric = 'NULLs'
  UNION ALL
  SELECT k.check_id, k.metric, d.keys, d.invalid, d.total, k.layer
  FROM checks k JOIN dups d ON d.layer = k.layer AND array_to_string(k.columns, ',') = d.keys WHERE k.metric = 'duplicates'
)
SELECT check_id, metric, column_or_keys, CAST(invalid_count AS BIGINT) AS invalid_count, CAST(total_count AS BIGINT) AS total_count,
  coalesce(CAST(invalid_count AS DOUBLE) / nullif(total_count, 0) * 100, 0.0) AS pct_invalid,
  layer AS datalake_layer, DATE '@run_date@' AS created_at
FROM r
