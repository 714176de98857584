SELECT * FROM brewery_landing WHERE ingestion_date >= DATE '@run_date@'
