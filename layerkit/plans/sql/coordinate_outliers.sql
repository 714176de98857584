WITH c AS (
  SELECT * FROM (@clean_rows@) x
  WHERE valid_longitude BETWEEN -180 AND 180 AND valid_latitude BETWEEN -90 AND 90
),
lon AS (
  SELECT country, valid_longitude AS m FROM (
    SELECT country, valid_longitude, row_number() OVER (PARTITION BY country ORDER BY valid_longitude) AS r, count(*) OVER (PARTITION BY country) AS n FROM c
  ) x WHERE r = floor((n + 1) / 2)
),
lat AS (
  SELECT country, valid_latitude AS m FROM (
    SELECT country, valid_latitude, row_number() OVER (PARTITION BY country ORDER BY valid_latitude) AS r, count(*) OVER (PARTITION BY country) AS n FROM c
  ) x WHERE r = floor((n + 1) / 2)
)
SELECT c.id, c.country, c.valid_longitude, c.valid_latitude,
  greatest(abs(c.valid_longitude - lon.m), abs(c.valid_latitude - lat.m)) AS distance
FROM c JOIN lon ON lon.country IS NOT DISTINCT FROM c.country JOIN lat ON lat.country IS NOT DISTINCT FROM c.country
WHERE greatest(abs(c.valid_longitude - lon.m), abs(c.valid_latitude - lat.m)) > 20
