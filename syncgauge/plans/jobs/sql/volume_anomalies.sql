WITH volumes AS (
  SELECT job_id, config_id AS connection_id, j.created_at,
    max(records_committed) AS records_committed
  FROM ({{sync_jobs}}) AS j JOIN ({{attempt_readings}}) AS a ON job_id = id
  WHERE state = 'succeeded' AND config_id IS NOT NULL AND j.created_at IS NOT NULL
    AND a.records_committed IS NOT NULL
  GROUP BY ALL
), baselines AS (
  SELECT * EXCLUDE (created_at), median(records_committed) OVER earlier AS baseline_records
  FROM volumes
  WINDOW earlier AS (
    PARTITION BY connection_id ORDER BY created_at, job_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
  )
  QUALIFY count(*) OVER earlier >= 5
)
SELECT *, CASE
  WHEN 10 * records_committed < baseline_records THEN 'drop'
  WHEN records_committed > 10 * baseline_records THEN 'spike'
END AS kind
FROM baselines
WHERE baseline_records > 0 AND kind IS NOT NULL
