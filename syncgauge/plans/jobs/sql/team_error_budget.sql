WITH outcomes AS (
  SELECT config_id AS connection_id, job_time, (state = 'failed')::INT AS failed
  FROM ({{sync_jobs}})
  WHERE state IN ('failed', 'succeeded')
    AND job_time BETWEEN TIMESTAMP '2024-01-03' AND TIMESTAMP '2024-01-31'
)
SELECT team, count(DISTINCT connection_id) AS connection_count, count(failed) AS ended_jobs,
  count(*) FILTER (failed = 1) AS failed_jobs, avg(failed) / 0.05 AS budget_used,
  avg(failed) FILTER (job_time >= TIMESTAMP '2024-01-30') / 0.05 AS burn_rate
FROM (SELECT DISTINCT * FROM critical_connections) LEFT JOIN outcomes USING (connection_id)
GROUP BY team
