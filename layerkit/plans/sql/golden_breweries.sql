SELECT * FROM (@golden_rows@) g
