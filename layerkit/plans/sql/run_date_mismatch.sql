SELECT ingestion_timestamp, ingestion_date, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS utc_date, count(*) AS rows
FROM brewery_landing GROUP BY ingestion_timestamp, ingestion_date
HAVING CAST(timezone('UTC', ingestion_timestamp) AS DATE) <> ingestion_date
