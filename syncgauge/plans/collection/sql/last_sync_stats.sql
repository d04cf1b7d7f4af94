SELECT s.connection_id, coalesce(c.connection_name, s.connection_id) AS connection_name,
  coalesce(c.source_name, 'unknown') AS source_name,
  coalesce(c.destination_name, 'unknown') AS destination_name,
  job_status, duration_seconds, records_committed, records_emitted, bytes_committed, bytes_emitted
FROM ({{latest_syncs}}) AS s LEFT JOIN ({{named_connections}}) AS c USING (connection_id)
