SELECT count(*) FILTER (WHERE website_url <> '') AS with_website FROM (@clean_rows@) c
