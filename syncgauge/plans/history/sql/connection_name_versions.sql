WITH runs AS (
  SELECT instance, run_id, finished_at, row_number() OVER in_order AS run_no,
    lead(finished_at) OVER in_order AS next_at
  FROM collection_runs WHERE ok
  WINDOW in_order AS (PARTITION BY instance ORDER BY run_id)
), sightings AS (
  SELECT instance, run_id, connection_id, max(
    json_extract_string(label_key, ['$.connection_name', '$.source_name', '$.destination_name'])
  ) AS shown
  FROM ({{keyed_history}}) WHERE metric = 'elt_connection_info' GROUP BY ALL
), islands AS (
  SELECT *, run_no - row_number() OVER (PARTITION BY instance, connection_id, shown ORDER BY run_id)
    AS island
  FROM sightings JOIN runs USING (instance, run_id)
)
SELECT instance, connection_id, min(run_id) AS first_run_id,
  shown[1] AS connection_name, shown[2] AS source_name, shown[3] AS destination_name,
  first(finished_at ORDER BY run_id) AS valid_from, last(next_at ORDER BY run_id) AS valid_to,
  count(*) AS run_count
FROM islands
GROUP BY instance, connection_id, shown, island
