WITH series AS (
  SELECT instance, family_no, value, metric || if(label_key = '{}', '', '{' || array_to_string([
    pair.key || '="'
      || replace(replace(replace(pair.value, '\', '\\'), '"', '\"'), chr(10), '\n') || '"'
    FOR pair IN map_entries(label_key::JSON::MAP(VARCHAR, VARCHAR))
  ], ',') || '}') AS line_text
  FROM ({{last_good_snapshot}}) JOIN metric_families ON metric = 'elt_' || suffix
)
SELECT instance, family_no,
  2 + row_number() OVER (PARTITION BY instance, family_no ORDER BY line_text) AS line_no,
  line_text, value
FROM series
UNION ALL
SELECT instance, family_no, unnest([1, 2]), unnest([
  '# HELP elt_' || suffix || ' ' || help_text, '# TYPE elt_' || suffix || ' gauge'
]), NULL
FROM (SELECT DISTINCT instance FROM collection_runs), metric_families
