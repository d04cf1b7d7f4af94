WITH samples AS (
  SELECT instance, run_id, finished_at, metric, label_key, value FROM ({{published_rows}})
  WHERE value IS NOT NULL
    AND metric NOT IN ('elt_exporter_up', 'elt_exporter_last_collection_duration_seconds')
  UNION ALL
  SELECT instance, run_id, collected_at, metric, '{}', value FROM ({{collection_health}})
  WHERE metric <> 'elt_exporter_last_success_timestamp_seconds'
), checked AS (
  SELECT *, ({{breaks_rule}}) AS broken,
    count(*) FILTER (NOT broken) OVER series AS episode, lead(finished_at) OVER series AS next_at
  FROM samples JOIN alert_rules USING (metric)
  WINDOW series AS (PARTITION BY rule_name, instance, label_key ORDER BY run_id)
), members AS (
  SELECT *, first(finished_at) OVER (
    PARTITION BY rule_name, instance, label_key, episode ORDER BY run_id
  ) AS started_at
  FROM checked WHERE broken
)
SELECT rule_name, instance, label_key, min(run_id) AS first_run_id, started_at,
  arg_min(finished_at, run_id) FILTER (finished_at >= started_at + to_seconds(hold_seconds))
    AS fired_at,
  last(next_at ORDER BY run_id) AS resolved_at, count(*) AS sample_count
FROM members
GROUP BY rule_name, instance, label_key, episode, started_at
HAVING fired_at IS NOT NULL
