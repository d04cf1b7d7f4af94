WITH readings AS (
  SELECT instance, connection_id, run_id, finished_at::DATE AS run_day,
    list(value ORDER BY metric) AS gauges
  FROM ({{published_rows}})
  WHERE value IS NOT NULL AND metric IN (
    'elt_sync_bytes_committed', 'elt_sync_bytes_emitted', 'elt_sync_last_duration_seconds',
    'elt_sync_records_committed', 'elt_sync_records_emitted'
  )
  GROUP BY ALL HAVING count(*) = 5
), compared AS (
  SELECT *, (
    gauges <> lag(gauges) OVER (PARTITION BY instance, connection_id ORDER BY run_id)
  ) IS TRUE AS is_new
  FROM readings
)
SELECT instance, connection_id, run_day, count(*) AS reading_count,
  count(*) FILTER (is_new) AS sync_count, sum(if(is_new, gauges[3], 0)) AS sync_seconds,
  sum(if(is_new, gauges[4], 0)) AS records_committed, sum(if(is_new, gauges[1], 0)) AS bytes_committed
FROM compared
GROUP BY ALL
