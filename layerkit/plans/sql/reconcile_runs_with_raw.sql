WITH s AS MATERIALIZED (SELECT * FROM (@raw_records@) r WHERE id <> ''),
x AS (
  SELECT s.run_id, s.id, bool_or(l.id IS NOT NULL) AS landed, bool_or(coalesce(l.id IS NOT NULL AND l.name IS NOT DISTINCT FROM s.name AND l.brewery_type IS NOT DISTINCT FROM s.brewery_type AND l.address_1 IS NOT DISTINCT FROM s.address_1 AND l.address_2 IS NOT DISTINCT FROM s.address_2 AND l.address_3 IS NOT DISTINCT FROM s.address_3 AND l.city IS NOT DISTINCT FROM s.city AND l.state_province IS NOT DISTINCT FROM s.state_province AND l.postal_code IS NOT DISTINCT FROM s.postal_code AND l.country IS NOT DISTINCT FROM s.country AND l.longitude IS NOT DISTINCT FROM s.longitude AND l.latitude IS NOT DISTINCT FROM s.latitude AND l.phone IS NOT DISTINCT FROM s.phone AND l.website_url IS NOT DISTINCT FROM s.website_url AND l.state IS NOT DISTINCT FROM s.state AND l.street IS NOT DISTINCT FROM s.street, false)) AS same
  FROM s LEFT JOIN brewery_landing l ON l.id = s.id AND l.ingestion_date = s.ingestion_date GROUP BY s.run_id, s.id
)
SELECT f.run_id, CAST(timezone('UTC', f.started_at) AS DATE) AS run_date, count(x.id) AS served_ids,
  count(*) FILTER (WHERE NOT landed) AS lost_ids, count(*) FILTER (WHERE landed AND NOT same) AS altered_ids, count(*) FILTER (WHERE same) AS matched_ids
FROM fetch_runs f LEFT JOIN x ON x.run_id = f.run_id GROUP BY f.run_id, f.started_at
