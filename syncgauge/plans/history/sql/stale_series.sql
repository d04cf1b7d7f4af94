WITH series AS ({{keyed_history}}), pairs AS (
  SELECT instance, max(run_id, 2)[2] AS previous_run_id, max(run_id) AS current_run_id
  FROM collection_runs WHERE ok GROUP BY instance
)
SELECT instance, metric, label_key, previous_run_id, current_run_id
FROM series JOIN pairs USING (instance) WHERE run_id = previous_run_id
EXCEPT
SELECT instance, metric, label_key, previous_run_id, current_run_id
FROM series JOIN pairs USING (instance) WHERE run_id = current_run_id
