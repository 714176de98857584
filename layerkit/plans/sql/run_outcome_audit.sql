SELECT f.run_id, f.status, p.complete, p.kept AS records_walked
FROM fetch_runs f JOIN (@run_progress@) p USING (run_id)
WHERE coalesce(f.status = 'success', false) <> p.complete
