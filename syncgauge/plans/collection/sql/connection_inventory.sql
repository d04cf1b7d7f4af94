SELECT connection_id, connection_name, source_name, destination_name, status
FROM ({{named_connections}})
WHERE live
