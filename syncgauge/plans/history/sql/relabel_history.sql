SELECT instance, run_id, collected_at, 'data_ops_' || suffix AS metric,
  to_json(map_from_entries(list_sort(map_entries(
    map_concat(h.label_key::JSON::MAP(VARCHAR, VARCHAR), MAP {'environment': 'prod'})
  ))))::VARCHAR AS label_key,
  value
FROM ({{published_rows}}) AS h JOIN metric_families ON h.metric = 'elt_' || suffix
