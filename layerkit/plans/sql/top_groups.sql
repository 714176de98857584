SELECT CAST(row_number() OVER w AS INTEGER) AS rank, brewery_type, country, state, city, breweries_qty
FROM (@aggregate_rows@) g
WINDOW w AS (ORDER BY breweries_qty DESC, brewery_type ASC NULLS FIRST, country ASC NULLS FIRST, state ASC NULLS FIRST, city ASC NULLS FIRST)
QUALIFY rank <= 5
