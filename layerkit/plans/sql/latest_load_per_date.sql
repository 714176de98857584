SELECT * FROM brewery_landing b
WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM brewery_landing x WHERE x.ingestion_date = b.ingestion_date)
