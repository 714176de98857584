WITH brewery_landing AS (
  SELECT * EXCLUDE (run_id) FROM (@raw_records@) r WHERE run_id = (SELECT min(run_id) FROM fetch_runs)
),
rd AS (SELECT CAST(timezone('UTC', started_at) AS DATE) AS d FROM fetch_runs WHERE run_id = (SELECT min(run_id) FROM fetch_runs)),
silver AS (SELECT * FROM (@clean_all_rows@) c WHERE ingestion_date >= (SELECT d FROM rd))
SELECT 'bronze' AS layer, count(*) AS row_count FROM brewery_landing
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'gold', (SELECT count(*) FROM (SELECT 1 FROM silver GROUP BY brewery_type, country, state, city) g)
UNION ALL SELECT 'quality', 6
