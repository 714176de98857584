SELECT * FROM (@quality_history_rows@) q
