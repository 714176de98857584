SELECT country, state, city,
  count(*) FILTER (WHERE ok) AS with_coords,
  count(*) FILTER (WHERE NOT ok) AS missing_coords,
  avg(valid_longitude) FILTER (WHERE ok) AS mean_longitude,
  avg(valid_latitude) FILTER (WHERE ok) AS mean_latitude
FROM (SELECT *, coalesce(valid_longitude BETWEEN -180 AND 180 AND valid_latitude BETWEEN -90 AND 90, false) AS ok FROM (@clean_rows@) c) c
GROUP BY country, state, city
