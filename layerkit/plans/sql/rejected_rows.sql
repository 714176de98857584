SELECT *, CASE WHEN coalesce(id, '') = '' THEN 'missing id' ELSE 'missing name' END AS reason
FROM brewery_landing
WHERE ingestion_date >= DATE '@run_date@' AND NOT (coalesce(id <> '', false) AND coalesce(name <> '', false))
