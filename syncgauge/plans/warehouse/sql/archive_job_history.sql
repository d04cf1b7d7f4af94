WITH winners AS (
  SELECT job_id FROM ({{sync_attempts}})
  QUALIFY 1 = row_number() OVER (PARTITION BY connection_id ORDER BY finished_at DESC, job_id DESC)
), reasons AS (
  SELECT coalesce(id, a.job_id) AS job_id, coalesce(tries, 0) AS attempt_rows, CASE
    WHEN id IS NULL THEN 'orphan'
    WHEN state IN ('running', 'pending', 'incomplete') THEN 'active'
    WHEN job_time >= TIMESTAMP '2024-01-30' THEN 'recent'
    WHEN id IN (SELECT job_id FROM winners) THEN 'latest_sync'
    ELSE 'old'
  END AS reason
  FROM ({{timed_jobs}})
  FULL JOIN (SELECT job_id, count(*) AS tries FROM attempts GROUP BY ALL) AS a ON a.job_id = id
)
SELECT job_id, reason, reason IN ('orphan', 'old') AS archived, attempt_rows FROM reasons
