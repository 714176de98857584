SELECT brewery_type, country, state, city, count(*) AS breweries_qty, DATE '@run_date@' AS ingestion_date
FROM (@clean_rows@) c
GROUP BY ALL
