SELECT country, state, count(*) AS row_count FROM (@clean_rows@) c GROUP BY country, state
