WITH messages AS (
  SELECT connection_id, finished_at,
    json_extract_string(if(malformed, NULL, output), '$.failures[*].message') AS texts
  FROM ({{sync_attempts}})
), reasons AS (
  SELECT connection_id, finished_at, unnest(list_distinct([
    regexp_replace(
      regexp_replace(regexp_replace(text, '"[^"]*"', '"?"', 'g'), '\d+', '#', 'g'),
      '[ \t\r\n]+', ' ', 'g'
    )
    FOR text IN texts
  ])) AS reason
  FROM messages
)
SELECT reason, count(*) AS attempt_count, count(DISTINCT connection_id) AS connection_count,
  min(finished_at) AS first_seen, max(finished_at) AS last_seen
FROM reasons
GROUP BY reason
