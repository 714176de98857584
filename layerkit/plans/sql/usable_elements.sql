-- One row per element of every usable attempt.
SELECT response_id, run_id, page, requested_at, CAST(position AS INTEGER) AS position, e FROM (
  SELECT response_id, run_id, page, requested_at, generate_subscripts(arr, 1) - 1 AS position, unnest(arr) AS e
  FROM (SELECT *, CAST(json_extract(body, '$[*]') AS JSON[]) AS arr FROM (@usable_attempts@) u) a
) x
