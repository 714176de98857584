WITH h AS MATERIALIZED (SELECT * FROM (@quality_history_rows@) q),
s AS (
  SELECT created_at, metric, column_or_keys, pct_invalid AS value FROM h
  UNION ALL SELECT created_at, 'rows', '', total_count FROM h WHERE metric = 'duplicates'
),
b AS (
  SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(value) OVER w END AS baseline_mean, CASE WHEN count(*) OVER w = 7 THEN stddev_samp(value) OVER w END AS baseline_std
  FROM s WINDOW w AS (PARTITION BY metric, column_or_keys ORDER BY created_at ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, coalesce(abs(value - baseline_mean) > 3 * baseline_std + 1e-9, false) AS alert FROM b
