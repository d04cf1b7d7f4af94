WITH gauges AS (
  SELECT instance, run_id, finished_at AS collected_at, ok::INT::DOUBLE AS elt_exporter_up,
    duration_seconds AS elt_exporter_last_collection_duration_seconds,
    coalesce(epoch_us(last(if(ok, finished_at, NULL) IGNORE NULLS) OVER earlier) / 1e6, 0)
      AS elt_exporter_last_success_timestamp_seconds
  FROM collection_runs
  WINDOW earlier AS (PARTITION BY instance ORDER BY run_id)
)
SELECT * FROM (UNPIVOT gauges ON COLUMNS('^elt_') INTO NAME metric VALUE value)
