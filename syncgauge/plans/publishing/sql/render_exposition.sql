WITH samples AS (
  SELECT * FROM ({{metrics_snapshot}})
  UNION ALL VALUES
    ('elt_exporter_up', '{}', 1),
    ('elt_exporter_last_success_timestamp_seconds', '{}', 1706659200),
    ('elt_exporter_last_collection_duration_seconds', '{}', 0)
), series AS (
  SELECT family_no, value, metric || if(label_key = '{}', '', '{' || array_to_string([
    pair.key || '="'
      || replace(replace(replace(pair.value, '\', '\\'), '"', '\"'), chr(10), '\n') || '"'
    FOR pair IN map_entries(label_key::JSON::MAP(VARCHAR, VARCHAR))
  ], ',') || '}') AS line_text
  FROM samples JOIN metric_families ON metric = 'elt_' || suffix
)
SELECT family_no, 2 + row_number() OVER (PARTITION BY family_no ORDER BY line_text) AS line_no,
  line_text, value
FROM series
UNION ALL
SELECT family_no, 1, '# HELP elt_' || suffix || ' ' || help_text, NULL FROM metric_families
UNION ALL
SELECT family_no, 2, '# TYPE elt_' || suffix || ' gauge', NULL FROM metric_families
