WITH failures AS (
  SELECT *, changed_at - lag(changed_at) OVER (PARTITION BY config_id ORDER BY changed_at) AS gap
  FROM job_changes
  WHERE op <> 'delete' AND config_id IS NOT NULL AND lower(status) = 'failed'
), numbered AS (
  SELECT *,
    count(*) FILTER (gap > INTERVAL 6 HOUR) OVER (PARTITION BY config_id ORDER BY changed_at)
      AS burst
  FROM failures
)
SELECT config_id AS connection_id, min(changed_at) AS first_failed_at,
  max(changed_at) AS last_failed_at, count(DISTINCT job_id) AS failed_jobs
FROM numbered
GROUP BY config_id, burst
