-- Raw-layer rows of every run: the first cap walked records, stamped with the run start; run_id last.
SELECT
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
  json_extract_string(x.e, '$.street') AS street,
  f.started_at AS ingestion_timestamp,
  CAST(timezone('UTC', f.started_at) AS DATE) AS ingestion_date,
  w.run_id
FROM (@walked_pages@) w
JOIN (@usable_elements@) x USING (response_id)
JOIN fetch_runs f ON f.run_id = w.run_id
WHERE w.records_before + x.position < coalesce(f.max_records, 1000)
