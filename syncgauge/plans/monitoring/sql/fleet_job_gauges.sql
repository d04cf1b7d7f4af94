WITH nearby AS (
  SELECT *, time_bucket(INTERVAL 15 MINUTE, collected_at) + to_minutes(15 * unnest(range(5)))
    AS grid_at
  FROM ({{published_rows}})
  WHERE value IS NOT NULL
    AND metric IN (SELECT 'elt_' || suffix FROM metric_families WHERE family_no BETWEEN 4 AND 8)
), contributions AS (
  SELECT * FROM nearby
  WHERE collected_at > grid_at - INTERVAL 1 HOUR AND collected_at <= grid_at
  QUALIFY 1 = row_number() OVER (
    PARTITION BY grid_at, metric, instance ORDER BY collected_at DESC, run_id DESC
  )
)
SELECT grid_at, metric, count(*) AS instance_count, sum(value) AS total, max(value) AS max_value
FROM contributions
GROUP BY ALL
