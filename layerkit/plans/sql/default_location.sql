SELECT country, state, coalesce(country, 'UNKNOWN') AS country_out, coalesce(state, 'UNKNOWN') AS state_out, count(*) AS rows
FROM brewery_landing GROUP BY country, state
