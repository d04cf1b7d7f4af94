SELECT as_of, connection_id, job_id, duration_seconds, records_committed
FROM generate_series(TIMESTAMP '2024-01-02', TIMESTAMP '2024-01-31', INTERVAL 1 DAY) AS d (as_of)
JOIN ({{sync_attempts}}) ON finished_at <= as_of
WHERE connection_id IS NOT NULL AND NOT deleted
QUALIFY 1 = row_number() OVER (
  PARTITION BY as_of, connection_id
  ORDER BY finished_at DESC, job_id DESC, started_at DESC, output DESC
)
