-- Rows of the clean layer for the run date, as a reader of the stored layer sees them.
SELECT * FROM (@clean_all_rows@) a WHERE ingestion_date >= DATE '@run_date@'
