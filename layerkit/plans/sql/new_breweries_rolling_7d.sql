WITH firsts AS (
  SELECT d, count(*) AS n FROM (SELECT id, min(ingestion_date) AS d FROM brewery_landing WHERE id <> '' GROUP BY id) f GROUP BY d
),
cal AS (SELECT DISTINCT ingestion_date FROM brewery_landing)
SELECT c.ingestion_date,
  CAST(coalesce((SELECT sum(n) FROM firsts WHERE d BETWEEN c.ingestion_date - INTERVAL 6 DAY AND c.ingestion_date), 0) AS BIGINT) AS new_ids_7d
FROM cal c
