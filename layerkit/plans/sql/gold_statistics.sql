SELECT count(*) AS total_breweries,
  count(DISTINCT coalesce(brewery_type, chr(0) || 'null')) AS brewery_types,
  count(*) FILTER (WHERE website_url <> '') AS with_website
FROM (@clean_rows@) c
