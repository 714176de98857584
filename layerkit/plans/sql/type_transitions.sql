WITH p AS (
  SELECT * FROM (SELECT *, lag(vals) OVER (PARTITION BY id ORDER BY ingestion_timestamp) AS prev FROM (@load_values@) l) x WHERE prev IS NOT NULL
)
SELECT prev.brewery_type AS old_type, vals.brewery_type AS new_type, count(*) AS changes, count(DISTINCT id) AS ids
FROM p WHERE prev.brewery_type IS DISTINCT FROM vals.brewery_type
GROUP BY 1, 2
