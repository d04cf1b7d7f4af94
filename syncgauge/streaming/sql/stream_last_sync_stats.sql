SELECT connection_id, job_id, finished_at, duration_seconds,
  records_committed, records_emitted, bytes_committed, bytes_emitted
FROM ({{sync_attempts}})
WHERE tried AND NOT deleted
QUALIFY 1 = row_number() OVER (
  PARTITION BY connection_id ORDER BY finished_at DESC, job_id DESC, started_at DESC, output DESC
)
