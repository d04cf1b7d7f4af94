WITH trails AS (
  SELECT instance, connection_id, max(run_id) AS run_id, list(value ORDER BY run_id DESC) AS trail
  FROM ({{published_rows}}) SEMI JOIN critical_connections USING (connection_id)
  WHERE value IS NOT NULL AND metric = 'elt_sync_last_duration_seconds'
  GROUP BY ALL
)
SELECT instance, connection_id, run_id, trail[1] AS latest_seconds,
  list_avg(trail[2:6]) AS baseline_seconds, latest_seconds / baseline_seconds AS ratio,
  latest_seconds > 2 * baseline_seconds AS regressed
FROM trails
WHERE baseline_seconds <> 0
