-- The last 100 runs, oldest first.
SELECT * FROM (SELECT * FROM collection_runs ORDER BY run_id DESC LIMIT 100) ORDER BY run_id
