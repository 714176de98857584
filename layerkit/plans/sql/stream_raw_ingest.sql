WITH firsts AS (
  SELECT run_id, page, arg_min(response_id, (received_at, response_id)) AS response_id
  FROM (@usable_attempts@) u JOIN api_responses a USING (response_id, run_id, page, attempt, requested_at, body)
  GROUP BY run_id, page
)
SELECT f.run_id, f.page, x.position,
  json_extract_string(x.e, '$.id') AS id,
  json_extract_string(x.e, '$.name') AS name,
  json_extract_string(x.e, '$.brewery_type') AS brewery_type,
  json_extract_string(x.e, '$.address_1') AS address_1,
  json_extract_string(x.e, '$.address_2') AS address_2,
  json_extract_string(x.e, '$.address_3') AS address_3,
  json_extract_string(x.e, '$.city') AS city,
  json_extract_string(x.e, '$.state_province') AS state_province,
  json_extract_string(x.e, '$.postal_code') AS postal_code,
  json_extract_string(x.e, '$.country') AS country,
  json_extract_string(x.e, '$.longitude') AS longitude,
  json_extract_string(x.e, '$.latitude') AS latitude,
  json_extract_string(x.e, '$.phone') AS phone,
  json_extract_string(x.e, '$.website_url') AS website_url,
  json_extract_string(x.e, '$.state') AS state,
  json_extract_string(x.e, '$.street') AS street
FROM firsts f JOIN (@usable_elements@) x USING (response_id)
