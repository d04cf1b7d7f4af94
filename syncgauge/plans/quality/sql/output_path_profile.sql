WITH documents AS (
  SELECT row_number() OVER () AS row_no, created_at, output FROM attempts WHERE json_valid(output)
), nodes AS (
  SELECT DISTINCT row_no, created_at,
    replace(regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g'), '"', '') AS path,
    CASE
      WHEN node.type = 'VARCHAR' THEN 'string'
      WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
      ELSE lower(node.type)
    END AS json_type
  FROM documents, LATERAL json_tree(output) AS node
)
SELECT path, json_type, count(*) AS attempt_rows,
  min(created_at) AS first_seen, max(created_at) AS last_seen
FROM nodes
GROUP BY ALL
