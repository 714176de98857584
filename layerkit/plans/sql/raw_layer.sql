SELECT * EXCLUDE (run_id) FROM (@raw_records@) r
