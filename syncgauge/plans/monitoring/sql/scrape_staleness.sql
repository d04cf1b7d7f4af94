WITH health AS (
  SELECT scrape_id, last(value ORDER BY line_no) FILTER (suffix(metric, '_exporter_up')) AS up,
    last(value ORDER BY line_no)
      FILTER (suffix(metric, '_exporter_last_success_timestamp_seconds')) AS success
  FROM ({{scraped_lines}}) WHERE len(label_names) = 0 GROUP BY ALL
)
SELECT DISTINCT scrape_id, instance,
  CASE
    WHEN body IS NULL OR http_status IS DISTINCT FROM 200 THEN 'unreachable'
    WHEN up IS NULL OR success IS NULL THEN 'unreadable'
    WHEN success = 0 THEN 'never_collected'
    WHEN up < 1 THEN 'stale'
    ELSE 'fresh'
  END AS state,
  if(state IN ('stale', 'fresh'), floor(epoch(scraped_at)) - floor(success), NULL)::BIGINT
    AS data_age_seconds
FROM scrapes LEFT JOIN health USING (scrape_id)
