WITH p AS (SELECT valid_longitude AS lon, valid_latitude AS lat, radians(valid_latitude) AS a FROM (@golden_rows@) g WHERE valid_longitude IS NOT NULL),
t AS (
  SELECT zoom, lon, lat, CAST(least(n - 1, floor(n * (lon + 180) / 360)) AS INTEGER) AS x,
    CAST(CASE WHEN lat > 85.0511 THEN 0 WHEN lat < -85.0511 THEN n - 1 ELSE floor(n * (1 - ln(tan(a) + 1 / cos(a)) / pi()) / 2) END AS INTEGER) AS y
  FROM p, (SELECT CAST(range AS INTEGER) AS zoom, 1 << CAST(range AS INTEGER) AS n FROM range(13)) z
)
SELECT zoom, x, y, count(*) AS breweries, CAST(sum(CAST(lon AS DECIMAL(15,12))) AS DOUBLE) / count(*) AS mean_longitude,
  CAST(sum(CAST(lat AS DECIMAL(15,12))) AS DOUBLE) / count(*) AS mean_latitude FROM t GROUP BY zoom, x, y
