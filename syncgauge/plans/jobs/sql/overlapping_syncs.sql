WITH syncs AS ({{sync_jobs}}), counted AS (
  SELECT id AS job_id, config_id AS connection_id, created_at, (
    SELECT count(*) FROM syncs AS earlier
    WHERE earlier.config_id = j.config_id AND earlier.updated_at > j.created_at
      AND earlier.created_at <= j.created_at
      AND (earlier.created_at < j.created_at OR earlier.id < j.id)
  ) AS open_jobs
  FROM syncs AS j
)
SELECT * FROM counted WHERE open_jobs > 0
