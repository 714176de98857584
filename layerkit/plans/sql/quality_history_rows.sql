WITH c AS (@clean_all_rows@),
d AS (SELECT DISTINCT ingestion_date FROM brewery_landing),
checks AS (SELECT * FROM (VALUES ('duplicates', 'id'), ('NULLs', 'id'), ('NULLs', 'name'), ('NULLs', 'country'), ('NULLs', 'state'), ('NULLs', 'brewery_type')) t(metric, column_or_keys)),
tot AS (
  SELECT ingestion_date, count(*) AS total,
    count(*) FILTER (WHERE id IS NULL) AS n_id, count(*) FILTER (WHERE name IS NULL) AS n_name,
    count(*) FILTER (WHERE country IS NULL) AS n_country, count(*) FILTER (WHERE state IS NULL) AS n_state,
    count(*) FILTER (WHERE brewery_type IS NULL) AS n_brewery_type
  FROM c GROUP BY ingestion_date
),
dup AS (SELECT ingestion_date, count(*) AS dups FROM (SELECT ingestion_date, id FROM c GROUP BY ingestion_date, id HAVING count(*) > 1) x GROUP BY ingestion_date),
r AS (
  SELECT d.ingestion_date AS created_at, k.metric, k.column_or_keys,
    CAST(coalesce(CASE
      WHEN k.metric = 'duplicates' THEN dup.dups
      WHEN k.column_or_keys = 'id' THEN tot.n_id
      WHEN k.column_or_keys = 'name' THEN tot.n_name
      WHEN k.column_or_keys = 'country' THEN tot.n_country
      WHEN k.column_or_keys = 'state' THEN tot.n_state
      ELSE tot.n_brewery_type END, 0) AS BIGINT) AS invalid_count,
    CAST(coalesce(tot.total, 0) AS BIGINT) AS total_count
  FROM d JOIN checks k ON true
  LEFT JOIN tot ON tot.ingestion_date = d.ingestion_date
  LEFT JOIN dup ON dup.ingestion_date = d.ingestion_date
)
SELECT created_at, metric, column_or_keys, invalid_count, total_count, coalesce(CAST(invalid_count AS DOUBLE) / nullif(total_count, 0) * 100, 0.0) AS pct_invalid, 'silver' AS datalake_layer
FROM r
