SELECT as_of,
  count(*) FILTER (state = 'failed' AND job_time >= as_of - INTERVAL 1 HOUR) AS failed_last_1h,
  count(*) FILTER (state = 'failed') AS failed_last_24h,
  count(*) FILTER (state = 'succeeded') AS succeeded_last_24h,
  count(*) FILTER (state = 'cancelled') AS cancelled_last_24h
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31', INTERVAL 1 HOUR) AS h (as_of)
LEFT JOIN ({{timed_jobs}}) ON job_time BETWEEN as_of - INTERVAL 24 HOUR AND as_of
GROUP BY as_of
