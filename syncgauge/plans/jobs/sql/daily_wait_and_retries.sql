WITH per_job AS (
  SELECT j.id, j.created_at::DATE AS created_day, state, count(a.job_id) AS tries,
    min(date_diff('microsecond', least(j.created_at, a.created_at), a.created_at)) / 1e6 AS wait
  FROM ({{sync_jobs}}) AS j LEFT JOIN (SELECT DISTINCT * FROM attempts) AS a ON a.job_id = j.id
  WHERE j.created_at IS NOT NULL
  GROUP BY ALL
)
SELECT created_day, count(*) AS sync_jobs, sum(tries)::BIGINT AS attempt_count,
  count(*) FILTER (tries > 1) AS retried_jobs,
  count(*) FILTER (tries > 1 AND state = 'succeeded') AS rescued_jobs,
  list(wait ORDER BY wait)[(count(wait) + 1) // 2] AS median_wait_seconds,
  list(wait ORDER BY wait)[(95 * count(wait) + 99) // 100] AS p95_wait_seconds
FROM per_job
GROUP BY created_day
