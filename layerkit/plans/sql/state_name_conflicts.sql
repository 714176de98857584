SELECT country, state, state_province, count(*) AS rows FROM (
  SELECT upper(replace(trim(country, ' '), 'ß', 'SS')) AS country, upper(replace(trim(state, ' '), 'ß', 'SS')) AS state,
    upper(replace(trim(state_province, ' '), 'ß', 'SS')) AS state_province FROM brewery_landing) s
WHERE state IS DISTINCT FROM state_province GROUP BY ALL
