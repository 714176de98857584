WITH per_load AS (
  SELECT ingestion_timestamp, ingestion_date, count(*) AS rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM brewery_landing x WHERE x.ingestion_timestamp = b.ingestion_timestamp AND x.ingestion_date = b.ingestion_date) d) AS repeated_rows
  FROM brewery_landing b GROUP BY ingestion_timestamp, ingestion_date
),
conflicts AS (
  SELECT ingestion_timestamp, count(*) AS conflicting_ids FROM (
    SELECT id, ingestion_timestamp FROM brewery_landing WHERE id IS NOT NULL
    GROUP BY id, ingestion_timestamp HAVING count(DISTINCT {'id': id, 'name': name, 'brewery_type': brewery_type, 'address_1': address_1, 'address_2': address_2, 'address_3': address_3, 'city': city, 'state_province': state_province, 'postal_code': postal_code, 'country': country, 'longitude': longitude, 'latitude': latitude, 'phone': phone, 'website_url': website_url, 'state': state, 'street': street}) > 1
  ) c GROUP BY ingestion_timestamp
)
SELECT p.ingestion_timestamp, p.ingestion_date, CAST(p.rows AS BIGINT) AS rows, CAST(p.repeated_rows AS BIGINT) AS repeated_rows,
  CAST(coalesce(c.conflicting_ids, 0) AS BIGINT) AS conflicting_ids
FROM per_load p LEFT JOIN conflicts c ON c.ingestion_timestamp = p.ingestion_timestamp
