SELECT country, brewery_type, count(*) AS breweries_qty,
  count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM (@clean_rows@) c GROUP BY country, brewery_type
