WITH a AS (SELECT DISTINCT id, (id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street) AS t FROM brewery_landing WHERE id IS NOT NULL AND ingestion_date = DATE '2025-12-14'),
b AS (SELECT DISTINCT id, (id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street) AS t FROM brewery_landing WHERE id IS NOT NULL AND ingestion_date = DATE '2025-12-15'),
ids AS (SELECT id FROM a UNION SELECT id FROM b)
SELECT id, CASE
  WHEN id NOT IN (SELECT id FROM a) THEN 'added'
  WHEN id NOT IN (SELECT id FROM b) THEN 'removed'
  WHEN EXISTS (SELECT 1 FROM a WHERE a.id = ids.id AND NOT EXISTS (SELECT 1 FROM b WHERE b.id = a.id AND b.t IS NOT DISTINCT FROM a.t))
    OR EXISTS (SELECT 1 FROM b WHERE b.id = ids.id AND NOT EXISTS (SELECT 1 FROM a WHERE a.id = b.id AND a.t IS NOT DISTINCT FROM b.t)) THEN 'changed'
  ELSE 'same' END AS change
FROM ids
