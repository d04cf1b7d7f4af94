-- The twelve data families at the time in `clock`, which the including statement defines.
WITH inventory AS ({{connection_inventory}}), syncs AS (
  SELECT json_object('connection_id', coalesce(connection_id[:200], 'unknown'))::VARCHAR AS labels,
    duration_seconds AS last_duration_seconds,
    records_committed, records_emitted, bytes_committed, bytes_emitted
  FROM ({{latest_syncs}})
  QUALIFY 1 = row_number() OVER (PARTITION BY labels ORDER BY connection_id DESC NULLS FIRST)
)
SELECT 'elt_running_jobs' AS metric, '{}' AS label_key, running_jobs::DOUBLE AS value
FROM ({{running_jobs}})
UNION
SELECT 'elt_sync_' || name, '{}', value FROM (UNPIVOT ({{outcomes_at_clock}}) ON COLUMNS(*))
UNION
SELECT 'elt_sync_' || name, labels, value FROM (UNPIVOT syncs ON COLUMNS(* EXCLUDE labels))
UNION
SELECT 'elt_connection_status',
  json_object('connection_id', connection_id[:200], 'status', status[:200])::VARCHAR, 1
FROM inventory
UNION
SELECT 'elt_connection_info', json_object(
  'connection_id', connection_id[:200], 'connection_name', connection_name[:200],
  'destination_name', destination_name[:200], 'source_name', source_name[:200]
)::VARCHAR, 1
FROM inventory
