WITH merged AS (
  SELECT lower(status) AS state, TIMESTAMP '2024-02-05' - coalesce(updated_at, created_at) AS age
  FROM ({{merge_job_changes}})
), counts AS (
  SELECT count(*) FILTER (state IN ('running', 'pending', 'incomplete')) AS running_jobs,
    count(*) FILTER (state = 'failed' AND age <= INTERVAL 1 HOUR) AS sync_failed_last_1h,
    count(*) FILTER (state = 'failed' AND age <= INTERVAL 1 DAY) AS sync_failed_last_24h,
    count(*) FILTER (state = 'succeeded' AND age <= INTERVAL 1 DAY) AS sync_succeeded_last_24h,
    count(*) FILTER (state = 'cancelled' AND age <= INTERVAL 1 DAY) AS sync_cancelled_last_24h
  FROM merged
)
SELECT 'elt_' || name AS metric, value::DOUBLE AS value FROM (UNPIVOT counts ON COLUMNS(*))
