-- The latest sync attempt of each connection that is not deleted.
SELECT * FROM ({{sync_attempts}})
WHERE NOT deleted
QUALIFY 1 = row_number() OVER (
  PARTITION BY connection_id ORDER BY finished_at DESC, job_id DESC, started_at DESC, output DESC
)
