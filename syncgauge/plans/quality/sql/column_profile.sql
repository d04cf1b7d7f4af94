WITH cells AS (
  SELECT 'actors' AS table_name, *
  FROM actors UNPIVOT INCLUDE NULLS (text FOR column_name IN (id, name))
  UNION ALL
  SELECT 'connections', * FROM (SELECT COLUMNS(*)::VARCHAR FROM connections)
  UNPIVOT INCLUDE NULLS (
    text FOR column_name IN (id, name, source_id, destination_id, status, tombstone)
  )
  UNION ALL
  SELECT 'jobs', * FROM (SELECT COLUMNS(*)::VARCHAR FROM jobs)
  UNPIVOT INCLUDE NULLS (
    text FOR column_name IN (id, config_id, scope, config_type, status, created_at, updated_at)
  )
  UNION ALL
  SELECT 'attempts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM attempts)
  UNPIVOT INCLUDE NULLS (text FOR column_name IN (job_id, created_at, updated_at, output))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
  count(DISTINCT text) AS distinct_count,
  if(data_type = 'VARCHAR', coalesce(sum(length(text)), 0), NULL)::BIGINT AS total_chars
FROM cells JOIN information_schema.columns USING (table_name, column_name)
GROUP BY table_name, column_name, data_type
