WITH batch AS (SELECT * FROM (@raw_records@) r WHERE run_id = (SELECT min(run_id) FROM fetch_runs))
SELECT * FROM brewery_landing WHERE ingestion_date NOT IN (SELECT ingestion_date FROM batch)
UNION ALL
SELECT * EXCLUDE (run_id) FROM batch
