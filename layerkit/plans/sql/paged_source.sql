SELECT w.run_id, w.page, x.position, json_extract_string(x.e, '$.id') AS id, CAST(len(json_keys(x.e)) AS INTEGER) AS n_keys
FROM (@walked_pages@) w JOIN (@usable_elements@) x USING (response_id)
