SELECT brewery_type, country, state, city, count(*) AS breweries_qty FROM (@clean_rows@) c GROUP BY ALL
