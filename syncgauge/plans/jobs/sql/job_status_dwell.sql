WITH stays AS (
  SELECT *, if(op = 'delete', 'deleted', coalesce(lower(status), 'unknown')) AS state
  FROM (SELECT DISTINCT * FROM job_changes)
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY job_id ORDER BY change_id)
), moves AS (
  SELECT state AS from_status, lead(state) OVER in_order AS to_status,
    greatest(date_diff('microsecond', changed_at, lead(changed_at) OVER in_order) / 1e6, 0) AS dwell
  FROM stays
  WINDOW in_order AS (PARTITION BY job_id ORDER BY change_id)
)
SELECT from_status, to_status, count(*) AS transitions,
  avg(dwell) AS mean_dwell_seconds, max(dwell) AS max_dwell_seconds
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
