SELECT id, trim(name, ' ') AS name, trim(brewery_type, ' ') AS brewery_type, address_1, address_2, address_3,
  trim(city, ' ') AS city, trim(state_province, ' ') AS state_province, trim(postal_code, ' ') AS postal_code,
  trim(country, ' ') AS country, longitude, latitude, trim(phone, ' ') AS phone, trim(website_url, ' ') AS website_url,
  trim(state, ' ') AS state, trim(street, ' ') AS street, ingestion_timestamp, ingestion_date
FROM brewery_landing
