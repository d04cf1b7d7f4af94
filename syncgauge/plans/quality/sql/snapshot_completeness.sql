WITH series AS (
  SELECT * FROM ({{keyed_history}}) LEFT JOIN metric_families ON metric = 'elt_' || suffix
), per_run AS (
  SELECT instance, run_id, count(*) AS series,
    count(DISTINCT family_no) FILTER (family_no BETWEEN 4 AND 8) AS job_gauges
  FROM series GROUP BY ALL
), per_connection AS (
  SELECT instance, run_id, connection_id,
    bool_or(family_no = 9) AS info, bool_or(family_no = 10) AS status,
    count(DISTINCT family_no) FILTER (family_no > 10) AS sync_gauges
  FROM series WHERE family_no >= 9 GROUP BY ALL
)
SELECT instance, run_id, coalesce(max(series), 0) AS series_count,
  5 - coalesce(max(job_gauges), 0) AS missing_job_gauges,
  count(*) FILTER (info <> status) AS unpaired_connections,
  count(*) FILTER (sync_gauges BETWEEN 1 AND 4) AS partial_connections,
  count(*) FILTER (sync_gauges > 0 AND NOT info) AS orphan_connections,
  missing_job_gauges = 0 AND unpaired_connections = 0 AND partial_connections = 0 AS is_complete
FROM collection_runs
LEFT JOIN per_run USING (instance, run_id)
LEFT JOIN per_connection USING (instance, run_id)
WHERE ok
GROUP BY instance, run_id
