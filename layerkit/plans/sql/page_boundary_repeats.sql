WITH rec AS (
  SELECT w.run_id, w.page, w.n, x.position, json_extract_string(x.e, '$.id') AS id
  FROM (@walked_pages@) w JOIN (@usable_elements@) x USING (response_id)
)
SELECT a.run_id, a.page, a.id
FROM rec a JOIN rec b ON a.run_id = b.run_id AND b.page = a.page - 1 AND b.position = b.n - 1
WHERE a.position = 0 AND a.id IS NOT NULL AND a.id = b.id
