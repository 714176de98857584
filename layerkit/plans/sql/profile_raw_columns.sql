WITH v AS (SELECT unnest(['id', 'name', 'brewery_type', 'address_1', 'address_2', 'address_3', 'city', 'state_province', 'postal_code', 'country', 'longitude', 'latitude', 'phone', 'website_url', 'state', 'street']) AS column_name, unnest([id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street]) AS value FROM brewery_landing),
c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY column_name, value)
SELECT column_name,
  CAST(coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS nulls,
  CAST(coalesce(sum(n) FILTER (WHERE trim(value, ' ') = ''), 0) AS BIGINT) AS blanks,
  CAST(coalesce(sum(n) FILTER (WHERE trim(value, ' ') NOT IN ('', value)), 0) AS BIGINT) AS padded,
  count(value) AS distinct_values,
  min(length(value)) AS min_length, max(length(value)) AS max_length,
  arg_min(value, (-n, value)) FILTER (WHERE value IS NOT NULL) AS top_value,
  coalesce(max(n) FILTER (WHERE value IS NOT NULL), 0) AS top_count
FROM c GROUP BY column_name
