WITH stored AS (
  SELECT instance, run_id, count(*) AS rows_before,
    count(DISTINCT (collected_at, metric, labels, value)) AS distinct_rows
  FROM metric_history GROUP BY ALL
), placed AS (
  SELECT *,
    run_id = (SELECT max(run_id) FROM collection_runs WHERE ok AND instance = s.instance) AS served,
    EXISTS (SELECT 1 FROM collection_runs WHERE instance = s.instance AND run_id > s.run_id)
      AS overtaken
  FROM stored AS s
)
SELECT instance, run_id,
  CASE
    WHEN served THEN 'served'
    WHEN ok AND finished_at >= TIMESTAMP '2024-01-30' THEN 'kept'
    WHEN ok THEN 'expired'
    WHEN NOT ok THEN 'failed'
    WHEN overtaken THEN 'abandoned'
    ELSE 'in_flight'
  END AS outcome,
  rows_before,
  if(outcome IN ('served', 'kept', 'in_flight'), distinct_rows, 0) AS rows_after
FROM placed LEFT JOIN collection_runs USING (instance, run_id)
