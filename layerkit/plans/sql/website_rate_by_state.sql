SELECT country, state, count(*) AS breweries_qty, count(*) FILTER (WHERE website_url <> '') AS with_website,
  count(*) FILTER (WHERE website_url <> '') / count(*) * 100 AS pct_with_website
FROM (@clean_rows@) c GROUP BY country, state
