SELECT ingestion_date, count(*) AS row_count, count(DISTINCT id) AS distinct_ids FROM brewery_landing GROUP BY ingestion_date
