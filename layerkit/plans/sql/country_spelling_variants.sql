SELECT nullif(upper(replace(trim(country, ' '), 'ß', 'SS')), '') AS country_standard,
  count(DISTINCT coalesce(country, chr(0) || 'null')) AS variants, count(*) AS rows
FROM brewery_landing GROUP BY 1
