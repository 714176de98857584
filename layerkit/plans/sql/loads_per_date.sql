SELECT ingestion_date, count(DISTINCT ingestion_timestamp) AS loads, min(ingestion_timestamp) AS first_load,
  max(ingestion_timestamp) AS last_load, count(*) AS rows
FROM brewery_landing GROUP BY ingestion_date
