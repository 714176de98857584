WITH b AS MATERIALIZED (SELECT r.*, coalesce(id <> '' AND name <> '', false) AS good FROM (@raw_records@) r),
n AS (SELECT ingestion_date, arg_max(run_id, (ingestion_timestamp, run_id)) AS run_id, arg_max(run_id, (ingestion_timestamp, run_id)) FILTER (WHERE good) AS good_run FROM b GROUP BY ingestion_date),
-- The clean rules read the rows that each date ends up with.
brewery_landing AS (SELECT b.* FROM b JOIN n USING (ingestion_date) WHERE b.run_id = n.good_run),
g AS (SELECT ingestion_date, count(*) AS records FROM (@clean_all_rows@) c GROUP BY ingestion_date, brewery_type, country, state, city),
d AS (SELECT DISTINCT CAST(timezone('UTC', started_at) AS DATE) AS day FROM fetch_runs)
SELECT 'bronze' AS layer, ingestion_date AS layer_date, count(*) AS row_count, count(*) AS records FROM b JOIN n USING (ingestion_date, run_id) GROUP BY ingestion_date
UNION ALL SELECT 'gold', ingestion_date, count(*), CAST(sum(records) AS BIGINT) FROM g GROUP BY ingestion_date
UNION ALL SELECT 'quality', day, 6, (SELECT count(*) FROM b JOIN n USING (ingestion_date, run_id) WHERE good AND ingestion_date = day) FROM d
