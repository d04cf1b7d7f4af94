WITH endpoints AS (
  SELECT id AS config_id, source_id AS actor_id FROM connections
  UNION SELECT id, destination_id FROM connections
)
SELECT actor_id, time_bucket(INTERVAL 6 HOUR, job_time) AS period_start,
  if(name <> '', name, 'unknown') AS actor_name, count(*) AS ended_jobs,
  count(*) FILTER (state = 'failed') AS failed_jobs,
  count(DISTINCT config_id) FILTER (state = 'failed') AS failing_connections
FROM ({{sync_jobs}}) JOIN endpoints USING (config_id) LEFT JOIN actors ON actors.id = actor_id
WHERE state IN ('failed', 'succeeded') AND job_time IS NOT NULL AND actor_id IS NOT NULL
GROUP BY ALL
HAVING failing_connections >= 2 AND 2 * failed_jobs >= ended_jobs
