-- The whole sample lines of the answered scrapes; values that are not finite are null.
WITH bodies AS (
  SELECT DISTINCT scrape_id, instance, scraped_at, string_split(body, chr(10))[:-2] AS lines
  FROM scrapes WHERE http_status = 200
), parsed AS (
  SELECT * EXCLUDE (lines), generate_subscripts(lines, 1) AS line_no, regexp_extract(
    unnest(lines),
    '^([a-zA-Z_]\w*)'
      || '(\{[a-zA-Z_]\w*="(?:[^"\\]|\\[\\"n])*"(?:,[a-zA-Z_]\w*="(?:[^"\\]|\\[\\"n])*")*\})?'
      || ' ([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|[+-]Inf)$',
    ['metric', 'labels', 'number']
  ) AS part
  FROM bodies
)
SELECT * EXCLUDE (part), part.metric,
  regexp_extract_all(part.labels, '(\w+)=("(?:[^"\\]|\\.)*")', 1) AS label_names,
  regexp_extract_all(part.labels, '(\w+)=("(?:[^"\\]|\\.)*")', 2) AS quoted_values,
  if(isfinite(TRY_CAST(part.number AS DOUBLE)), TRY_CAST(part.number AS DOUBLE), NULL) AS value
FROM parsed
WHERE part.metric <> '' AND list_unique(label_names) = len(label_names)
