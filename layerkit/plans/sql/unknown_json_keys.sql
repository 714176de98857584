SELECT key_name, count(*) AS elements, count(DISTINCT response_id) AS responses, min(requested_at) AS first_seen
FROM (
  SELECT response_id, requested_at, unnest(list_filter(json_keys(e), lambda k: NOT list_contains(
    ['id', 'name', 'brewery_type', 'address_1', 'address_2', 'address_3', 'city', 'state_province', 'postal_code',
     'country', 'longitude', 'latitude', 'phone', 'website_url', 'state', 'street'], k))) AS key_name
  FROM (@usable_elements@) x
) k GROUP BY key_name
