WITH moved AS (
  SELECT *, finished_at::DATE AS finish_day
  FROM ({{sync_attempts}}) LEFT JOIN connections ON id = connection_id
  WHERE tried
)
SELECT (3 - bit_count(grouping(finish_day, destination_id, source_id)))::INT AS depth,
  finish_day, destination_id, source_id, count(*) AS attempt_count,
  sum(records_committed) AS records_committed, sum(bytes_committed) AS bytes_committed
FROM moved
GROUP BY ROLLUP (finish_day, destination_id, source_id)
HAVING count(*) > 0
