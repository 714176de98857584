SELECT p.run_id, CAST(p.next_page AS INTEGER) AS resume_page, p.kept AS records_landed,
  (SELECT count(*) FROM api_responses a WHERE a.run_id = p.run_id AND a.page = p.next_page) AS failed_attempts
FROM (@run_progress@) p WHERE NOT p.complete
