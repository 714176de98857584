SELECT response_id, position,
  json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.name') AS name,
  json_extract_string(e, '$.brewery_type') AS brewery_type, json_extract_string(e, '$.address_1') AS address_1,
  json_extract_string(e, '$.address_2') AS address_2, json_extract_string(e, '$.address_3') AS address_3,
  json_extract_string(e, '$.city') AS city, json_extract_string(e, '$.state_province') AS state_province,
  json_extract_string(e, '$.postal_code') AS postal_code, json_extract_string(e, '$.country') AS country,
  json_extract_string(e, '$.longitude') AS longitude, json_extract_string(e, '$.latitude') AS latitude,
  json_extract_string(e, '$.phone') AS phone, json_extract_string(e, '$.website_url') AS website_url,
  json_extract_string(e, '$.state') AS state, json_extract_string(e, '$.street') AS street
FROM (@usable_elements@) x
