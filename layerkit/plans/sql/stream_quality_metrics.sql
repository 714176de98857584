SELECT *, null_count / rows * 100 AS pct_null FROM (SELECT ingestion_date, 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_count FROM brewery_landing GROUP BY ingestion_date UNION ALL SELECT ingestion_date, 'name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS null_count FROM brewery_landing GROUP BY ingestion_date UNION ALL SELECT ingestion_date, 'country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE country IS NULL) AS null_count FROM brewery_landing GROUP BY ingestion_date UNION ALL SELECT ingestion_date, 'state' AS column_name, count(*) AS rows, count(*) FILTER (WHERE state IS NULL) AS null_count FROM brewery_landing GROUP BY ingestion_date UNION ALL SELECT ingestion_date, 'brewery_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE brewery_type IS NULL) AS null_count FROM brewery_landing GROUP BY ingestion_date) m
