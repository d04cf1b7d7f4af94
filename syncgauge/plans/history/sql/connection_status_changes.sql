WITH statuses AS (
  SELECT instance, connection_id, run_id, finished_at AS changed_at,
    max(json_extract_string(label_key, '$.status')) AS status
  FROM ({{published_rows}}) WHERE metric = 'elt_connection_status' GROUP BY ALL
), changes AS (
  SELECT * EXCLUDE (status),
    lag(status) OVER (PARTITION BY instance, connection_id ORDER BY run_id) AS from_status,
    status AS to_status
  FROM statuses
  QUALIFY from_status <> to_status
)
SELECT *, count(*) OVER (
  PARTITION BY instance, connection_id ORDER BY changed_at
  RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW
) AS changes_last_24h
FROM changes
