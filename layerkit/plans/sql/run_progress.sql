-- Per run: cap, records available to the uncapped walk, kept records, last kept page, next page, completeness.
SELECT run_id, cap, available, kept,
  (SELECT min(w.page) FROM (@walked_pages@) w WHERE w.run_id = b.run_id AND kept > 0 AND w.records_before + w.n >= kept) AS last_page,
  coalesce(last_walked + 1, 1) AS next_page,
  coalesce(last_n < 200, false) OR available >= cap AS complete
FROM (
  SELECT f.run_id, CAST(coalesce(f.max_records, 1000) AS INTEGER) AS cap,
    CAST(coalesce(s.available, 0) AS BIGINT) AS available,
    least(CAST(coalesce(f.max_records, 1000) AS BIGINT), CAST(coalesce(s.available, 0) AS BIGINT)) AS kept,
    s.last_walked, s.last_n
  FROM fetch_runs f LEFT JOIN (
    SELECT run_id, sum(n) AS available, max(page) AS last_walked, arg_max(n, page) AS last_n FROM (@walked_pages@) w GROUP BY run_id
  ) s USING (run_id)
) b
