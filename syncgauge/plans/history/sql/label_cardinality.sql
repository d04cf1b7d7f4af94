WITH labelled AS (
  SELECT metric, unnest(map_entries(label_key::JSON::MAP(VARCHAR, VARCHAR))) AS pair
  FROM (SELECT DISTINCT instance, metric, label_key FROM ({{published_rows}}))
), per_value AS (
  SELECT metric, pair.key AS label_name, pair.value AS text, count(*) AS series
  FROM labelled GROUP BY ALL
)
SELECT metric, label_name, sum(series)::BIGINT AS series_count, count(*) AS distinct_values,
  max(series) AS max_series_per_value, max(length(text))::INT AS max_value_chars
FROM per_value
GROUP BY ALL
