SELECT country, count(*) AS breweries_qty,
  count(*) FILTER (WHERE fl_valid_postal_code) AS valid,
  count(*) FILTER (WHERE NOT fl_valid_postal_code) AS not_valid,
  count(*) FILTER (WHERE fl_valid_postal_code IS NULL) AS missing,
  count(*) FILTER (WHERE fl_valid_postal_code) / count(*) * 100 AS pct_valid
FROM (@clean_rows@) c GROUP BY country
