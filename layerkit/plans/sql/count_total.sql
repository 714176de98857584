SELECT count(*) AS total_breweries FROM (@clean_rows@) c
