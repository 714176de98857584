SELECT id, count(*) AS rows,
  count(DISTINCT (id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street)) AS distinct_rows,
  count(DISTINCT name) AS distinct_names, min(ingestion_timestamp) AS first_load, max(ingestion_timestamp) AS last_load
FROM (@clean_rows@) c GROUP BY id HAVING count(*) >= 2
