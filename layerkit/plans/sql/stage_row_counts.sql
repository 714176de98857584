SELECT 'raw' AS stage, count(*) AS row_count FROM brewery_landing
UNION ALL SELECT 'fresh', count(*) FROM brewery_landing WHERE ingestion_date >= DATE '@run_date@'
UNION ALL SELECT 'clean', count(*) FROM (@clean_rows@) c
UNION ALL SELECT 'groups', count(*) FROM (@aggregate_rows@) g
