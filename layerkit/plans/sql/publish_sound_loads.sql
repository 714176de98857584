SELECT * FROM (@clean_all_rows@) a WHERE ingestion_date NOT IN (SELECT created_at FROM (@drift_rows@) d WHERE alert)
