-- Lifetime runs, items (a missing count is 0) and start.
SELECT count(*)::BIGINT AS runs, coalesce(sum(coalesce(new_items, 0)), 0)::BIGINT AS items, min(run_at) AS started_at
FROM collection_runs
