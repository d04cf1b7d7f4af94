WITH words (table_name, column_name, raw_value, known) AS (
  SELECT 'connections', 'status', status, ['active', 'inactive', 'deprecated'] FROM connections
  UNION ALL
  SELECT 'jobs', 'status', status,
    ['running', 'pending', 'incomplete', 'succeeded', 'failed', 'cancelled']
  FROM jobs
  UNION ALL SELECT 'jobs', 'scope', scope, ['sync'] FROM jobs
  UNION ALL SELECT 'jobs', 'config_type', config_type, ['sync'] FROM jobs
)
SELECT table_name, column_name, raw_value, count(*) AS row_count,
  count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share,
  list_contains(known, lower(raw_value)) IS TRUE AS recognised
FROM words
GROUP BY table_name, column_name, raw_value, known
