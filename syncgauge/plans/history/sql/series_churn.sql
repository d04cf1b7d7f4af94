WITH runs AS (
  SELECT instance, run_id, lead(run_id) OVER (PARTITION BY instance ORDER BY run_id) AS next_run_id
  FROM collection_runs WHERE ok
), shown AS (
  SELECT instance, run_id, metric, label_key, TRUE AS now FROM ({{published_rows}})
), inherited AS (
  SELECT instance, next_run_id AS run_id, metric, label_key, TRUE AS earlier
  FROM shown JOIN runs USING (instance, run_id)
), compared AS (
  SELECT * FROM shown FULL JOIN inherited USING (instance, run_id, metric, label_key)
)
SELECT instance, run_id, count(now) AS series_count,
  count(now) FILTER (earlier IS NULL) AS added_series,
  count(earlier) FILTER (now IS NULL) AS retired_series
FROM runs LEFT JOIN compared USING (instance, run_id)
GROUP BY ALL
