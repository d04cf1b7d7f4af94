WITH instances AS (
  SELECT instance, max(run_id) AS run_id, max(run_id) FILTER (ok) AS good_run_id
  FROM collection_runs GROUP BY instance
), health AS (
  SELECT instance, good_run_id, metric, '{}' AS label_key, value
  FROM ({{collection_health}}) JOIN instances USING (instance, run_id)
)
SELECT * FROM health
UNION ALL
SELECT instance, run_id, metric, label_key, value
FROM ({{current_rows}}) WHERE metric NOT IN (SELECT metric FROM health)
UNION ALL
SELECT instance, NULL, unnest([
  'elt_running_jobs', 'elt_sync_failed_last_1h', 'elt_sync_failed_last_24h',
  'elt_sync_succeeded_last_24h', 'elt_sync_cancelled_last_24h'
]), '{}', 0
FROM instances WHERE good_run_id IS NULL
