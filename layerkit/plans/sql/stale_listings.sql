WITH cal AS (
  SELECT ingestion_date, row_number() OVER (ORDER BY ingestion_date) AS r, count(*) OVER () AS top
  FROM (SELECT DISTINCT ingestion_date FROM brewery_landing WHERE id IS NOT NULL) d
),
last AS (SELECT id, max(ingestion_date) AS last_load_date FROM brewery_landing WHERE id IS NOT NULL GROUP BY id)
SELECT l.id, l.last_load_date, CAST(c.top - c.r AS BIGINT) AS missed_load_dates
FROM last l JOIN cal c ON c.ingestion_date = l.last_load_date
WHERE c.top - c.r >= 7
