-- Clean-layer rules applied to every landed row, each against its own load date.
SELECT
  id,
  trim(name, ' ') AS name,
  upper(replace(trim(brewery_type, ' '), 'ß', 'SS')) AS brewery_type,
  address_1,
  address_2,
  address_3,
  trim(city, ' ') AS city,
  trim(state_province, ' ') AS state_province,
  trim(postal_code, ' ') AS postal_code,
  nullif(coalesce(upper(replace(trim(country, ' '), 'ß', 'SS')), 'UNKNOWN'), '') AS country,
  longitude,
  latitude,
  trim(phone, ' ') AS phone,
  trim(website_url, ' ') AS website_url,
  nullif(coalesce(upper(replace(trim(state, ' '), 'ß', 'SS')), 'UNKNOWN'), '') AS state,
  trim(street, ' ') AS street,
  ingestion_timestamp,
  ingestion_date,
  regexp_matches(postal_code, '[0-9]{5}-[0-9]{4}') AS fl_valid_postal_code,
  CASE WHEN regexp_full_match(longitude, '-?[0-9]+\.[0-9]*') THEN TRY_CAST(longitude AS DOUBLE) END AS valid_longitude,
  CASE WHEN regexp_full_match(latitude, '-?[0-9]+\.[0-9]*') THEN TRY_CAST(latitude AS DOUBLE) END AS valid_latitude,
  coalesce(address_1, trim(street, ' '), address_2, address_3) AS valid_address
FROM brewery_landing
WHERE id <> '' AND name <> ''
