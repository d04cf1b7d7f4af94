WITH spans AS (
  SELECT created_at AS opens,
    if(state IN ('running', 'pending', 'incomplete'), TIMESTAMP '9999-01-01', updated_at) AS closes
  FROM ({{timed_jobs}}) WHERE closes > opens
), events AS (
  SELECT opens AS moment, 1 AS delta FROM spans
  UNION ALL SELECT closes, -1 FROM spans
  UNION ALL SELECT unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31', INTERVAL 1 HOUR)), 0
), levels AS (
  SELECT moment, (sum(delta) OVER (ORDER BY moment))::BIGINT AS open_jobs FROM events
)
SELECT date_trunc('hour', moment) AS hour_start, arg_min(open_jobs, moment) AS open_at_start,
  max(open_jobs) AS peak_open
FROM levels
WHERE moment >= TIMESTAMP '2024-01-01' AND moment < TIMESTAMP '2024-01-31'
GROUP BY ALL
