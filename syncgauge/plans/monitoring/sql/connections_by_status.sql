SELECT json_extract_string(label_key, '$.status') AS status,
  sum(value) AS total, count(DISTINCT instance) AS instance_count
FROM ({{current_rows}})
WHERE value IS NOT NULL AND metric = 'elt_connection_status'
GROUP BY ALL
