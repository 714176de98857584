SELECT value, CASE WHEN regexp_full_match(value, '-?[0-9]+\.[0-9]*') THEN TRY_CAST(value AS DOUBLE) END AS value_double
FROM (SELECT longitude AS value FROM brewery_landing UNION SELECT latitude FROM brewery_landing) v
WHERE value IS NOT NULL
