SELECT country, count(*) AS breweries_qty, count(valid_longitude) AS lon_parsed, count(valid_latitude) AS lat_parsed,
  count(*) FILTER (WHERE valid_longitude IS NOT NULL AND valid_latitude IS NOT NULL) AS both_parsed,
  count(*) FILTER (WHERE valid_longitude BETWEEN -180 AND 180 AND valid_latitude BETWEEN -90 AND 90) AS in_range
FROM (@clean_rows@) c GROUP BY country
