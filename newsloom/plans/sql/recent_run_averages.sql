-- Means over each run and up to nine before it.
SELECT run_id,
       avg(coalesce(new_items, 0)::DOUBLE) OVER w AS avg_new,
       avg(duration_seconds) OVER w AS avg_duration
FROM collection_runs
WINDOW w AS (ORDER BY run_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
