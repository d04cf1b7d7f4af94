WITH readings AS ({{attempt_readings}}), counts AS (
  SELECT 'actors' AS table_name, count(*) - count(nullif(name, '')) AS blank_name FROM actors
  UNION ALL BY NAME
  SELECT 'connections' AS table_name, count(*) - count(nullif(name, '')) AS blank_name,
    count(*) - count(*) FILTER (lower(status) IN ('active', 'inactive', 'deprecated'))
      AS unknown_status
  FROM connections
  UNION ALL BY NAME
  SELECT 'jobs' AS table_name,
    count(*) - count(*) FILTER (
      state IN ('running', 'pending', 'incomplete', 'succeeded', 'failed', 'cancelled')
    ) AS unknown_status,
    count(*) - (SELECT count(*) FROM ({{sync_jobs}})) AS not_sync,
    count(*) - count(config_id) AS null_config_id,
    count(*) - count(job_time) AS no_time,
    count(*) FILTER (updated_at < created_at) AS reversed_times
  FROM ({{timed_jobs}})
  UNION ALL BY NAME
  SELECT 'attempts' AS table_name,
    count(*) FILTER (updated_at < created_at) AS reversed_times,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM attempts)) AS repeated_row,
    count(*) - count(output) AS null_output,
    count(*) FILTER (malformed) AS malformed_json,
    count(*) FILTER (incomplete) AS absent_leaf,
    count(*) FILTER (len(bad_leaves) > 0) AS non_numeric_leaf
  FROM readings
)
SELECT *
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE table_name) INTO NAME check_name VALUE violations)
