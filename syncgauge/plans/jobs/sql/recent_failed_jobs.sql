SELECT id AS job_id, job_time AS failed_at,
  job_time >= TIMESTAMP '2024-01-30 23:00:00' AS within_1h,
  config_id AS connection_id, coalesce(c.connection_name, config_id) AS connection_name,
  coalesce(c.source_name, 'unknown') AS source_name,
  coalesce(c.destination_name, 'unknown') AS destination_name,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM attempts) AS a WHERE a.job_id = id) AS attempt_count
FROM ({{timed_jobs}}) LEFT JOIN ({{named_connections}}) AS c ON config_id = c.connection_id
WHERE state = 'failed' AND job_time >= TIMESTAMP '2024-01-30'
