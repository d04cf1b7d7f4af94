-- All connections, deleted or not, with their display names.
WITH named_actors AS (SELECT * FROM actors WHERE name <> '')
SELECT id AS connection_id, if(name <> '', name, id) AS connection_name,
  coalesce((SELECT a.name FROM named_actors a WHERE a.id = source_id), 'unknown') AS source_name,
  coalesce((SELECT a.name FROM named_actors a WHERE a.id = destination_id), 'unknown')
    AS destination_name,
  coalesce(lower(status), 'unknown') AS status, tombstone IS NOT TRUE AS live,
  source_id, destination_id
FROM connections
