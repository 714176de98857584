WITH r AS MATERIALIZED (SELECT * REPLACE (lower(trim(id, ' ')) AS id) FROM (@clean_all_rows@) a WHERE trim(id, ' ') <> ''),
d AS (SELECT DISTINCT ingestion_date AS as_of FROM r),
s AS (
  SELECT as_of, country, brewery_type, row_number() OVER (
    PARTITION BY as_of, id ORDER BY ingestion_date DESC, ingestion_timestamp DESC, country NULLS LAST, brewery_type NULLS LAST) AS n
  FROM d JOIN r ON ingestion_date <= as_of
)
SELECT as_of, country, brewery_type, count(*) AS breweries FROM s WHERE n = 1 GROUP BY as_of, country, brewery_type
