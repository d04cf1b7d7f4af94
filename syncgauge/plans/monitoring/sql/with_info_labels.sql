WITH served AS ({{current_rows}}), info AS (
  SELECT instance, connection_id, max(
    json_extract_string(label_key, ['$.connection_name', '$.source_name', '$.destination_name'])
  ) AS shown
  FROM served WHERE metric = 'elt_connection_info' GROUP BY ALL
)
SELECT instance, metric, connection_id, coalesce(shown[1], 'unknown') AS connection_name,
  coalesce(shown[2], 'unknown') AS source_name, coalesce(shown[3], 'unknown') AS destination_name,
  value
FROM served LEFT JOIN info USING (instance, connection_id)
WHERE value IS NOT NULL AND json_keys(label_key) = ['connection_id']
