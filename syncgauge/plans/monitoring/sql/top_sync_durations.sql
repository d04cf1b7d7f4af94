SELECT (row_number() OVER (ORDER BY value DESC, connection_id, instance))::INT AS place,
  instance, connection_id, value AS duration_seconds
FROM ({{current_rows}})
WHERE value IS NOT NULL AND metric = 'elt_sync_last_duration_seconds'
QUALIFY place <= 10
