SELECT count(DISTINCT coalesce(brewery_type, chr(0) || 'null')) AS brewery_types FROM (@clean_rows@) c
