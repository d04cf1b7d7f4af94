WITH outcomes AS (
  SELECT *, count(*) FILTER (state = 'succeeded') OVER in_order AS incident,
    lead(job_time) OVER in_order AS next_at
  FROM ({{sync_jobs}})
  WHERE state IN ('failed', 'succeeded') AND config_id IS NOT NULL AND job_time IS NOT NULL
  WINDOW in_order AS (PARTITION BY config_id ORDER BY job_time, id)
)
SELECT config_id AS connection_id, first(id ORDER BY job_time, id) AS first_job_id,
  min(job_time) AS started_at, count(*) AS failed_jobs,
  last(next_at ORDER BY job_time, id) AS recovered_at,
  date_diff('microsecond', started_at, recovered_at) / 1e6 AS recovery_seconds
FROM outcomes
WHERE state = 'failed'
GROUP BY config_id, incident
