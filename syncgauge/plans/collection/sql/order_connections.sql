SELECT id AS connection_id, if(name <> '', name, id) AS connection_name,
  row_number() OVER (ORDER BY name NULLS LAST, id) AS sort_position
FROM connections
WHERE tombstone IS NOT TRUE
