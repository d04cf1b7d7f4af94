-- Each sync job with each of its distinct attempts, or with an all-null one if it has none.
SELECT j.id AS job_id, j.config_id AS connection_id, coalesce(j.state, 'unknown') AS job_status,
  a.job_id IS NOT NULL AS tried,
  EXISTS (SELECT 1 FROM connections WHERE id = j.config_id AND tombstone) AS deleted,
  coalesce(a.created_at, j.created_at) AS started_at,
  coalesce(a.updated_at, j.updated_at) AS finished_at,
  greatest(date_diff('microsecond', started_at, finished_at) / 1e6, 0) AS duration_seconds,
  a.output, a.malformed, a.bad_leaves,
  a.records_committed AS stated_committed, a.records_emitted AS stated_emitted,
  coalesce(a.records_committed, 0) AS records_committed,
  coalesce(a.records_emitted, 0) AS records_emitted,
  coalesce(a.bytes_committed, 0) AS bytes_committed,
  coalesce(a.bytes_emitted, 0) AS bytes_emitted
FROM ({{sync_jobs}}) AS j
LEFT JOIN (SELECT DISTINCT * FROM ({{attempt_readings}})) AS a ON a.job_id = j.id
