SELECT job_id, connection_id, job_status, started_at, finished_at, duration_seconds,
  records_committed, records_emitted, bytes_committed, bytes_emitted,
  CASE
    WHEN output IS NULL THEN 'absent'
    WHEN malformed THEN 'malformed'
    WHEN len(bad_leaves) > 0 THEN 'bad_leaf'
    ELSE 'ok'
  END AS output_state
FROM ({{sync_attempts}})
