WITH r AS MATERIALIZED (
  SELECT id, country, state, city, valid_longitude AS lon, valid_latitude AS lat, coalesce(abs(valid_longitude) <= 180 AND abs(valid_latitude) <= 90, false) AS ok,
    CASE WHEN trim(id, ' ') <> '' AND id <> 'UNKNOWN' THEN id END AS i,
    CASE WHEN trim(country, ' ') <> '' AND country <> 'UNKNOWN' THEN country END AS c,
    CASE WHEN trim(state, ' ') <> '' AND state <> 'UNKNOWN' THEN state END AS s,
    CASE WHEN trim(city, ' ') <> '' AND city <> 'UNKNOWN' THEN city END AS t
  FROM (@clean_rows@) a
),
m1 AS (SELECT i, avg(lon) AS lon, avg(lat) AS lat FROM r WHERE ok GROUP BY i),
m2 AS (SELECT c, s, t, avg(lon) AS lon, avg(lat) AS lat FROM r WHERE ok GROUP BY c, s, t),
m3 AS (SELECT c, s, avg(lon) AS lon, avg(lat) AS lat FROM r WHERE ok GROUP BY c, s),
m4 AS (SELECT c, avg(lon) AS lon, avg(lat) AS lat FROM r WHERE ok GROUP BY c)
SELECT r.id, r.country, r.state, r.city,
  CASE WHEN ok THEN r.lon ELSE coalesce(m1.lon, m2.lon, m3.lon, m4.lon) END AS longitude,
  CASE WHEN ok THEN r.lat ELSE coalesce(m1.lat, m2.lat, m3.lat, m4.lat) END AS latitude,
  CASE WHEN ok THEN 'own' WHEN m1.lon IS NOT NULL THEN 'brewery' WHEN m2.lon IS NOT NULL THEN 'city' WHEN m3.lon IS NOT NULL THEN 'state'
    WHEN m4.lon IS NOT NULL THEN 'country' ELSE 'none' END AS source
FROM r LEFT JOIN m1 ON m1.i = r.i LEFT JOIN m2 ON m2.c = r.c AND m2.s = r.s AND m2.t = r.t LEFT JOIN m3 ON m3.c = r.c AND m3.s = r.s LEFT JOIN m4 ON m4.c = r.c
