SELECT instance, metric, label_key, date_trunc('hour', collected_at) AS hour_start,
  count(*) AS sample_count, min(value) AS min_value, max(value) AS max_value,
  avg(value) AS mean_value, arg_max(value, run_id) AS closing_value
FROM ({{published_rows}})
WHERE value IS NOT NULL
GROUP BY ALL
