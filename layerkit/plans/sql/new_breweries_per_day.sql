WITH good AS (SELECT * FROM brewery_landing WHERE id <> ''),
firsts AS (SELECT id, min(ingestion_date) AS d FROM good GROUP BY id)
SELECT b.ingestion_date, count(*) AS rows,
  (SELECT count(DISTINCT id) FROM good g WHERE g.ingestion_date = b.ingestion_date) AS loaded_ids,
  (SELECT count(*) FROM firsts f WHERE f.d = b.ingestion_date) AS new_ids
FROM brewery_landing b GROUP BY b.ingestion_date
