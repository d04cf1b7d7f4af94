WITH missing (reference_name, missing_key) AS (
  SELECT 'connections.source_id', source_id
  FROM connections ANTI JOIN actors ON source_id = actors.id
  UNION ALL
  SELECT 'connections.destination_id', destination_id
  FROM connections ANTI JOIN actors ON destination_id = actors.id
  UNION ALL
  SELECT 'jobs.config_id', config_id FROM jobs ANTI JOIN connections ON config_id = connections.id
  UNION ALL
  SELECT 'attempts.job_id', job_id::VARCHAR FROM attempts ANTI JOIN jobs ON job_id = jobs.id
)
SELECT *, count(*) AS row_count FROM missing WHERE missing_key IS NOT NULL GROUP BY ALL
