SELECT column_name, value, upper(replace(trim(value, ' '), 'ß', 'SS')) AS standard, count(*) AS rows
FROM (
  SELECT 'brewery_type' AS column_name, brewery_type AS value FROM brewery_landing
  UNION ALL SELECT 'country', country FROM brewery_landing
  UNION ALL SELECT 'state', state FROM brewery_landing
) v
GROUP BY column_name, value
