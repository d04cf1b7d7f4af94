SELECT date_trunc('hour', coalesce(updated_at, created_at)) AS hour_start,
  count(*) AS attempt_count, count(*) FILTER (malformed) AS malformed_count,
  coalesce(sum(records_committed), 0) AS records_committed,
  coalesce(sum(records_emitted), 0) AS records_emitted,
  coalesce(sum(bytes_committed), 0) AS bytes_committed,
  coalesce(sum(bytes_emitted), 0) AS bytes_emitted
FROM (SELECT DISTINCT * FROM ({{attempt_readings}}))
WHERE hour_start IS NOT NULL
GROUP BY ALL
