WITH timed AS ({{timed_jobs}})
SELECT id AS job_id, config_id AS connection_id, state AS status,
  date_diff('microsecond', job_time, TIMESTAMP '2024-01-31') / 1e6 AS idle_seconds,
  EXISTS (
    SELECT 1 FROM timed WHERE state = 'succeeded' AND config_id = j.config_id AND id > j.id
  ) AS superseded
FROM timed AS j
WHERE state IN ('running', 'pending', 'incomplete')
  AND (job_time IS NULL OR job_time < TIMESTAMP '2024-01-30 18:00:00')
