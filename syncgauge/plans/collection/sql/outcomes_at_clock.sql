-- The outcome counts at the time in `clock`, which the including statement defines.
WITH aged AS (SELECT state, (SELECT as_of FROM clock) - job_time AS age FROM ({{timed_jobs}}))
SELECT count(if(state = 'failed' AND age <= INTERVAL 1 HOUR, 1, NULL)) AS failed_last_1h,
  count(if(state = 'failed', 1, NULL)) AS failed_last_24h,
  count(if(state = 'succeeded', 1, NULL)) AS succeeded_last_24h,
  count(if(state = 'cancelled', 1, NULL)) AS cancelled_last_24h
FROM aged
WHERE age <= INTERVAL 24 HOUR
