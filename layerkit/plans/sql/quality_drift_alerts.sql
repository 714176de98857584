SELECT * FROM (@drift_rows@) d
