SELECT ingestion_date, brewery_type, country, state, city, count(*) AS breweries_qty FROM (@clean_all_rows@) c GROUP BY ALL
