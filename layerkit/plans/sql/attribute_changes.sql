WITH p AS (
  SELECT * FROM (SELECT *, lag(vals) OVER (PARTITION BY id ORDER BY ingestion_timestamp) AS prev FROM (@load_values@) l) x WHERE prev IS NOT NULL
)
SELECT id, ingestion_timestamp AS changed_at, 'id' AS field, prev.id AS old_value, vals.id AS new_value FROM p WHERE prev.id IS DISTINCT FROM vals.id UNION ALL SELECT id, ingestion_timestamp AS changed_at, 'name' AS field, prev.name AS old_value, vals.name AS new_value FROM p WHERE prev.name IS DISTINCT FROM vals.name UNION ALL SELECT id, ingestion_timestamp AS changed_at, 'brewery_type' AS field, prev.brewery_type AS old_value, vals.brewery_type AS new_value FROM p WHERE prev.brewery_type IS DISTINCT FROM vals.brewery_type UNION ALL SELECT id, ingestion_timestamp AS changed_at, 'address_1' AS field, prev.address_1 AS old_value, vals.address_1 AS new_value FROM p WHERE prev.address_1 IS DISTINCT FROM vals.address_1 UNION ALL SELECT id, ingestion_timestamp AS changed_at, 'address_2' AS field, prev.address_2 AS old_value, vals.address_2 AS new_value FROM p WHERE prev.address_2 IS DISTINCT FROM vals.address_2 UNION ALL SELECT id, ingestion_timestamp AS changed_at, 'address_3' AS field, prev.address_3 AS old_value, vals.address_3 AS new_value FROM p WHERE prev.address_3 IS DISTINCT FROM vals.address_3 UNION ALL SELECT id, ingestion_timestamp AS changed_at, 'city' AS field, prev.city AS old_value, vals.city AS new_value FROM p WHERE prev.city IS DISTINCT FROM vals.city UNION ALL SELECT id, ingestion_timestamp AS changed_at, 'state_province' AS field, prev.state_province AS old_value, vals.state_province AS new_value FROM p WHERE prev.state_province IS DISTINCT FROM vals.state_province UNION ALL SELECT id, ingestion_timestamp AS changed_at, 'postal_code' AS field, prev.postal_code AS old_value, vals.postal_code AS new_value FROM p WHERE prev.postal_code IS DISTINCT FROM vals.postal_code UNION ALL SELECT id, ingestion_timestamp AS changed_at, 'country' AS field, prev.country AS old_value, vals.country AS new_value FROM p WHERE prev.country IS DISTINCT FROM vals.country UNION ALL SELECT id, ingestion_timestamp AS changed_at, 'longitude' AS field, prev.longitude AS old_value, vals.longitude AS new_value FROM p WHERE prev.longitude IS DISTINCT FROM vals.longitude UNION ALL SELECT id, ingestion_timestamp AS changed_at, 'latitude' AS field, prev.latitude AS old_value, vals.latitude AS new_value FROM p WHERE prev.latitude IS DISTINCT FROM vals.latitude UNION ALL SELECT id, ingestion_timestamp AS changed_at, 'phone' AS field, prev.phone AS old_value, vals.phone AS new_value FROM p WHERE prev.phone IS DISTINCT FROM vals.phone UNION ALL SELECT id, ingestion_timestamp AS changed_at, 'website_url' AS field, prev.website_url AS old_value, vals.website_url AS new_value FROM p WHERE prev.website_url IS DISTINCT FROM vals.website_url UNION ALL SELECT id, ingestion_timestamp AS changed_at, 'state' AS field, prev.state AS old_value, vals.state AS new_value FROM p WHERE prev.state IS DISTINCT FROM vals.state UNION ALL SELECT id, ingestion_timestamp AS changed_at, 'street' AS field, prev.street AS old_value, vals.street AS new_value FROM p WHERE prev.street IS DISTINCT FROM vals.street
