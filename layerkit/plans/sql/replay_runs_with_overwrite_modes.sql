WITH ord AS (SELECT run_id, partition_overwrite, row_number() OVER (ORDER BY started_at, run_id) AS k FROM fetch_runs),
lw AS (SELECT coalesce(max(k), 1) AS k FROM ord WHERE partition_overwrite IS DISTINCT FROM 'dynamic'),
b AS (SELECT r.*, o.k FROM (@raw_records@) r JOIN ord o USING (run_id) WHERE o.k >= (SELECT k FROM lw)),
latest AS (SELECT ingestion_date, max(k) AS k FROM b GROUP BY ingestion_date)
SELECT b.* EXCLUDE (run_id, k) FROM b JOIN latest l ON l.ingestion_date = b.ingestion_date AND l.k = b.k
