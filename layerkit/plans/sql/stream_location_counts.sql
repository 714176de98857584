SELECT CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS day, upper(replace(trim(country, ' '), 'ß', 'SS')) AS country,
  count(*) AS rows, count(DISTINCT id) AS distinct_ids
FROM brewery_landing GROUP BY 1, 2
