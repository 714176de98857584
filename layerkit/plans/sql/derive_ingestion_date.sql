SELECT DISTINCT ingestion_timestamp, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS ingestion_date FROM brewery_landing
