SELECT 'all' AS level, NULL AS country, NULL AS state, NULL AS city, count(*) AS breweries_qty FROM (@clean_rows@) c
UNION ALL SELECT 'country', country, NULL, NULL, count(*) FROM (@clean_rows@) c GROUP BY country
UNION ALL SELECT 'state', country, state, NULL, count(*) FROM (@clean_rows@) c GROUP BY country, state
UNION ALL SELECT 'city', country, state, city, count(*) FROM (@clean_rows@) c GROUP BY country, state, city
