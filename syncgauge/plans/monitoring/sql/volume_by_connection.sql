SELECT instance, connection_id,
  max(value) FILTER (metric = 'elt_sync_records_emitted') AS records_emitted,
  max(value) FILTER (metric = 'elt_sync_records_committed') AS records_committed,
  max(value) FILTER (metric = 'elt_sync_bytes_emitted') AS bytes_emitted,
  max(value) FILTER (metric = 'elt_sync_bytes_committed') AS bytes_committed
FROM ({{current_rows}})
GROUP BY ALL
HAVING coalesce(records_emitted, records_committed, bytes_emitted, bytes_committed) IS NOT NULL
