WITH syncs AS ({{sync_jobs}}), gaps AS (
  SELECT config_id, date_diff(
    'microsecond', lag(created_at) OVER (PARTITION BY config_id ORDER BY created_at), created_at
  ) / 1e6 AS gap
  FROM (SELECT DISTINCT config_id, created_at FROM syncs WHERE created_at IS NOT NULL)
), figures AS (
  SELECT connection_id,
    (SELECT max(job_time) FROM syncs WHERE config_id = connection_id AND state = 'succeeded')
      AS last_success_at,
    (SELECT list(gap ORDER BY gap)[(count(gap) + 1) // 2] FROM gaps WHERE config_id = connection_id)
      AS usual_gap_seconds
  FROM ({{named_connections}}) WHERE live AND status = 'active'
)
SELECT connection_id, last_success_at,
  date_diff('microsecond', last_success_at, greatest(last_success_at, TIMESTAMP '2024-01-31')) / 1e6
    AS age_seconds,
  usual_gap_seconds,
  CASE
    WHEN last_success_at IS NULL THEN 'never'
    WHEN age_seconds > 2 * coalesce(usual_gap_seconds, 86400) THEN 'overdue'
    ELSE 'fresh'
  END AS freshness
FROM figures
