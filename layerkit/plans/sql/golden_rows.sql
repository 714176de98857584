-- One record per brewery: each field from the latest load that has it, the least value on ties.
WITH r AS (
  SELECT * REPLACE (lower(trim(id, ' ')) AS id, nullif(name, '') AS name, nullif(brewery_type, '') AS brewery_type, nullif(valid_address, '') AS valid_address,
    nullif(city, '') AS city, nullif(state_province, '') AS state_province, nullif(state, 'UNKNOWN') AS state, nullif(country, 'UNKNOWN') AS country,
    nullif(postal_code, '') AS postal_code, nullif(phone, '') AS phone, nullif(website_url, '') AS website_url),
    abs(valid_longitude) <= 180 AND abs(valid_latitude) <= 90 AS located, -epoch_us(ingestion_timestamp) AS age
  FROM (@clean_all_rows@) a
)
SELECT id,
  arg_min(name, (age, name)) FILTER (WHERE name IS NOT NULL) AS name,
  arg_min(brewery_type, (age, brewery_type)) FILTER (WHERE brewery_type IS NOT NULL) AS brewery_type,
  arg_min(valid_address, (age, valid_address)) FILTER (WHERE valid_address IS NOT NULL) AS valid_address,
  arg_min(city, (age, city)) FILTER (WHERE city IS NOT NULL) AS city,
  arg_min(state_province, (age, state_province)) FILTER (WHERE state_province IS NOT NULL) AS state_province,
  arg_min(state, (age, state)) FILTER (WHERE state IS NOT NULL) AS state,
  arg_min(country, (age, country)) FILTER (WHERE country IS NOT NULL) AS country,
  arg_min(postal_code, (age, postal_code)) FILTER (WHERE postal_code IS NOT NULL) AS postal_code,
  arg_min(phone, (age, phone)) FILTER (WHERE phone IS NOT NULL) AS phone,
  arg_min(website_url, (age, website_url)) FILTER (WHERE website_url IS NOT NULL) AS website_url,
  arg_min(valid_longitude, (age, valid_longitude, valid_latitude)) FILTER (WHERE located) AS valid_longitude,
  arg_min(valid_latitude, (age, valid_longitude, valid_latitude)) FILTER (WHERE located) AS valid_latitude,
  max(ingestion_timestamp) AS last_loaded
FROM r WHERE id <> '' GROUP BY id
