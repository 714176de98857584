SELECT brewery_type, country, state, city, breweries_qty,
  row_number() OVER (ORDER BY breweries_qty DESC, brewery_type ASC NULLS FIRST, country ASC NULLS FIRST, state ASC NULLS FIRST, city ASC NULLS FIRST) AS position
FROM (@aggregate_rows@) g
