WITH lists AS MATERIALIZED (
  SELECT row_number() OVER () AS attempt, connection_id, finished_at,
    json_extract(if(malformed, NULL, output), '$.sync.standardSyncOutput.streamStats[*]') AS entries
  FROM ({{sync_attempts}})
), entries AS (
  SELECT attempt, connection_id, finished_at, entry ->> '$.stream' AS stream_name, [
    if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), text, '0')::DOUBLE
    FOR text IN json_extract_string(entry, ['$.stats.recordsEmitted', '$.stats.recordsCommitted'])
  ] AS records
  FROM (SELECT * EXCLUDE (entries), unnest(entries) AS entry FROM lists)
  WHERE json_type(entry, '$.stream') = 'VARCHAR'
)
SELECT connection_id, stream_name, count(DISTINCT attempt) AS attempt_count,
  sum(records[1]) AS records_emitted, sum(records[2]) AS records_committed,
  max(finished_at) FILTER (records[2] > 0) AS last_delivered_at
FROM entries
GROUP BY ALL
