-- Restarts walk on page by page; a record is new if neither the run nor the restart has met its id.
WITH RECURSIVE u AS MATERIALIZED (SELECT * FROM (@usable_attempts@) a),
landed AS MATERIALIZED (SELECT * FROM (@raw_records@) r),
stopped AS MATERIALIZED (
  SELECT p.run_id, p.next_page, p.cap - p.kept AS room, f.started_at,
    coalesce((SELECT max(requested_at) FROM api_responses a WHERE a.run_id = p.run_id), f.started_at) AS later
  FROM (@run_progress@) p JOIN fetch_runs f USING (run_id) WHERE NOT p.complete
),
answers AS MATERIALIZED (
  SELECT s.run_id, u.page, arg_min(u.response_id, (u.requested_at, u.response_id)) AS response_id, arg_min(u.n, (u.requested_at, u.response_id)) AS n
  FROM stopped s JOIN u ON u.page >= s.next_page AND u.requested_at > s.later GROUP BY s.run_id, u.page
),
walk AS (
  SELECT a.* FROM answers a JOIN stopped s ON s.run_id = a.run_id AND s.next_page = a.page
  UNION ALL SELECT a.* FROM walk w JOIN answers a ON a.run_id = w.run_id AND a.page = w.page + 1 WHERE w.n >= 200
),
e AS (
  SELECT w.run_id, w.page, x.position, x.e, json_extract_string(x.e, '$.id') AS id, s.started_at, s.room
  FROM walk w JOIN (@usable_elements@) x USING (response_id) JOIN stopped s ON s.run_id = w.run_id
),
fresh AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY page, position) AS k FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, id ORDER BY page, position) AS nth FROM e
  ) z
  WHERE coalesce(trim(id, ' '), '') = '' OR (nth = 1 AND NOT EXISTS (SELECT 1 FROM landed l WHERE l.run_id = z.run_id AND l.id = z.id))
)
SELECT run_id, page, position, id,
  json_extract_string(e, '$.name') AS name, json_extract_string(e, '$.brewery_type') AS brewery_type,
  json_extract_string(e, '$.address_1') AS address_1, json_extract_string(e, '$.address_2') AS address_2, json_extract_string(e, '$.address_3') AS address_3,
  json_extract_string(e, '$.city') AS city, json_extract_string(e, '$.state_province') AS state_province, json_extract_string(e, '$.postal_code') AS postal_code,
  json_extract_string(e, '$.country') AS country, json_extract_string(e, '$.longitude') AS longitude, json_extract_string(e, '$.latitude') AS latitude,
  json_extract_string(e, '$.phone') AS phone, json_extract_string(e, '$.website_url') AS website_url, json_extract_string(e, '$.state') AS state,
  json_extract_string(e, '$.street') AS street, started_at AS ingestion_timestamp, CAST(timezone('UTC', started_at) AS DATE) AS ingestion_date
FROM fresh WHERE k <= room
