-- The distinct history rows with their label key; values that are not finite are null.
SELECT DISTINCT instance, run_id, collected_at, metric,
  to_json(map_from_entries(list_sort(map_entries(labels::JSON::MAP(VARCHAR, VARCHAR)))))::VARCHAR
    AS label_key,
  json_extract_string(labels, '$.connection_id') AS connection_id,
  if(isfinite(value), value, NULL) AS value
FROM metric_history
