SELECT c.connection_id, connection_name, c.status,
  c.connection_id IN (SELECT connection_id FROM critical_connections) AS critical,
  count(j.id) AS sync_jobs,
  count(*) FILTER (state IN ('running', 'pending', 'incomplete')) AS active_jobs,
  count(*) FILTER (state = 'failed' AND job_time >= TIMESTAMP '2024-01-30') AS failed_last_24h,
  avg((state = 'succeeded')::INT) FILTER (state IN ('succeeded', 'failed')) AS success_rate,
  first(coalesce(state, 'unknown') ORDER BY job_time DESC, j.id DESC) FILTER (j.id IS NOT NULL)
    AS last_job_status
FROM ({{named_connections}}) AS c LEFT JOIN ({{sync_jobs}}) AS j ON config_id = c.connection_id
WHERE live
GROUP BY c.connection_id, connection_name, c.status
