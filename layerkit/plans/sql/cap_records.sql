SELECT run_id, cap, available, kept, CAST(last_page AS INTEGER) AS last_page FROM (@run_progress@) p
