WITH p AS MATERIALIZED (SELECT id, radians(valid_longitude) AS lon, radians(valid_latitude) AS lat FROM (@golden_rows@) g WHERE valid_longitude IS NOT NULL),
d AS (
  SELECT a.id, b.id AS other, 12742 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) AS km
  FROM p a LEFT JOIN p b ON a.id <> b.id
)
SELECT id, arg_min(other, (round(km, 9), other)) AS nearest_id, arg_min(km, (round(km, 9), other)) AS distance_km FROM d GROUP BY id
