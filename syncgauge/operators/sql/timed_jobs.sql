-- The jobs with their lower-cased status and the time at which they last moved.
SELECT *, lower(status) AS state, coalesce(updated_at, created_at) AS job_time FROM jobs
