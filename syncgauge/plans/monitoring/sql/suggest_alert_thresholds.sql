WITH samples AS (
  SELECT instance, metric, value FROM ({{published_rows}})
  WHERE value IS NOT NULL AND metric IN ('elt_running_jobs', 'elt_sync_failed_last_24h')
  UNION ALL
  SELECT instance, 'elt_exporter_last_collection_duration_seconds', duration_seconds
  FROM collection_runs WHERE ok
), sorted AS (
  SELECT instance, metric, count(*) AS n, list(value ORDER BY value) AS ascending
  FROM samples GROUP BY ALL
), picked AS (
  SELECT *, ascending[(n + 1) // 2] AS typical_value, ascending[(95 * n + 99) // 100] AS threshold
  FROM sorted
)
SELECT instance, metric, n AS value_count, typical_value, threshold,
  len([v FOR v IN ascending IF v > threshold]) AS values_above
FROM picked
