WITH cal AS (
  SELECT d AS ingestion_date, lag(d) OVER (ORDER BY d) AS previous_date FROM (SELECT DISTINCT ingestion_date AS d FROM brewery_landing) x
),
t AS (SELECT DISTINCT id, ingestion_date, {'id': id, 'name': name, 'brewery_type': brewery_type, 'address_1': address_1, 'address_2': address_2, 'address_3': address_3, 'city': city, 'state_province': state_province, 'postal_code': postal_code, 'country': country, 'longitude': longitude, 'latitude': latitude, 'phone': phone, 'website_url': website_url, 'state': state, 'street': street} AS v FROM brewery_landing WHERE id IS NOT NULL),
pairs AS (
  SELECT c.ingestion_date, c.previous_date, i.id,
    EXISTS (SELECT 1 FROM t WHERE t.id = i.id AND t.ingestion_date = c.ingestion_date) AS on_cur,
    EXISTS (SELECT 1 FROM t WHERE t.id = i.id AND t.ingestion_date = c.previous_date) AS on_prev,
    EXISTS (SELECT 1 FROM t a WHERE a.id = i.id AND a.ingestion_date = c.ingestion_date
              AND NOT EXISTS (SELECT 1 FROM t b WHERE b.id = i.id AND b.ingestion_date = c.previous_date AND b.v IS NOT DISTINCT FROM a.v))
    OR EXISTS (SELECT 1 FROM t b WHERE b.id = i.id AND b.ingestion_date = c.previous_date
              AND NOT EXISTS (SELECT 1 FROM t a WHERE a.id = i.id AND a.ingestion_date = c.ingestion_date AND a.v IS NOT DISTINCT FROM b.v)) AS differs
  FROM cal c JOIN (SELECT DISTINCT id, ingestion_date FROM t) i ON i.ingestion_date IN (c.ingestion_date, c.previous_date)
  WHERE c.previous_date IS NOT NULL
)
SELECT c.ingestion_date, c.previous_date,
  count(DISTINCT p.id) FILTER (WHERE p.on_cur AND NOT p.on_prev) AS added,
  count(DISTINCT p.id) FILTER (WHERE p.on_prev AND NOT p.on_cur) AS removed,
  count(DISTINCT p.id) FILTER (WHERE p.on_cur AND p.on_prev AND p.differs) AS changed,
  count(DISTINCT p.id) FILTER (WHERE p.on_cur AND p.on_prev AND NOT p.differs) AS same
FROM cal c LEFT JOIN pairs p ON p.ingestion_date = c.ingestion_date
WHERE c.previous_date IS NOT NULL
GROUP BY c.ingestion_date, c.previous_date
