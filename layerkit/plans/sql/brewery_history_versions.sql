WITH m AS (
  SELECT *, CASE WHEN vals IS NOT DISTINCT FROM lag(vals) OVER (PARTITION BY id ORDER BY ingestion_timestamp) THEN 0 ELSE 1 END AS new_v
  FROM (@load_values@) l
),
v AS (SELECT *, CAST(sum(new_v) OVER (PARTITION BY id ORDER BY ingestion_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS version FROM m),
s AS (SELECT id, version, min(ingestion_timestamp) AS valid_from, min(vals) AS vals FROM v GROUP BY id, version)
SELECT id, version, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, vals.name AS name, vals.brewery_type AS brewery_type, vals.address_1 AS address_1, vals.address_2 AS address_2, vals.address_3 AS address_3, vals.city AS city, vals.state_province AS state_province, vals.postal_code AS postal_code, vals.country AS country, vals.longitude AS longitude, vals.latitude AS latitude, vals.phone AS phone, vals.website_url AS website_url, vals.state AS state, vals.street AS street
FROM s
