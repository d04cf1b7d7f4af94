WITH RECURSIVE active AS (
  SELECT * FROM ({{named_connections}}) WHERE live AND status = 'active'
), failing AS (
  SELECT config_id AS connection_id FROM ({{sync_jobs}})
  WHERE state IN ('failed', 'succeeded')
  GROUP BY config_id
  HAVING first(state ORDER BY job_time DESC, id DESC) = 'failed'
), impact (connection_id, hops, cause_connection_id) USING KEY (connection_id) AS (
  SELECT connection_id, 0, connection_id FROM active SEMI JOIN failing USING (connection_id)
  UNION ALL
  SELECT fed.connection_id, min(hops) + 1, min(cause_connection_id)
  FROM impact
  JOIN active AS feeder USING (connection_id)
  JOIN active AS fed ON fed.source_id = feeder.destination_id
  WHERE fed.connection_id NOT IN (SELECT connection_id FROM recurring.impact)
  GROUP BY fed.connection_id
)
SELECT * FROM impact
