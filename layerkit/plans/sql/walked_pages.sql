-- Pages a pager reads without a cap: contiguous usable pages from 1, ending after the first short page.
SELECT run_id, page, response_id, n, records_before FROM (
  SELECT *,
    row_number() OVER w AS seq,
    coalesce(sum(CASE WHEN n < 200 THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS short_before,
    CAST(coalesce(sum(n) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS records_before
  FROM (
    SELECT run_id, page, arg_max(response_id, (attempt, response_id)) AS response_id, arg_max(n, (attempt, response_id)) AS n
    FROM (@usable_attempts@) u WHERE page >= 1 GROUP BY run_id, page
  ) c
  WINDOW w AS (PARTITION BY run_id ORDER BY page)
) x
WHERE seq = page AND short_before = 0
