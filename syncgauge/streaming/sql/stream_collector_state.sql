WITH runs AS (
  SELECT *, max(run_id) FILTER (ok) OVER (PARTITION BY instance) AS good_run_id,
    max(finished_at) OVER () AS fleet_clock
  FROM (SELECT DISTINCT * FROM collection_runs)
)
SELECT instance, max(run_id) AS last_run_id, arg_max(finished_at, run_id) AS last_finished_at,
  arg_max(finished_at, run_id) FILTER (ok) AS last_success_at,
  count(*) FILTER (good_run_id IS NULL OR run_id > good_run_id) AS consecutive_failures,
  CASE
    WHEN last_finished_at < max(fleet_clock) - INTERVAL 2 HOUR THEN 'silent'
    WHEN arg_max(ok, run_id) THEN 'up'
    ELSE 'down'
  END AS state
FROM runs
GROUP BY instance
