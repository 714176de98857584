SELECT 'duplicates' AS metric, 'id' AS column_or_keys, invalid_count, total_count,
  coalesce(CAST(invalid_count AS DOUBLE) / nullif(total_count, 0) * 100, 0.0) AS pct_invalid
FROM (SELECT (SELECT count(*) FROM (SELECT id FROM (@clean_rows@) c GROUP BY id HAVING count(*) > 1) d) AS invalid_count,
             (SELECT count(*) FROM (@clean_rows@) c) AS total_count) x
