WITH samples AS (
  SELECT *, if(label_key = '{}', regexp_extract(
    metric, '_exporter_(up|last_success_timestamp_seconds|last_collection_duration_seconds)$', 1
  ), '') AS gauge
  FROM ({{ingest_scrapes}})
), usable AS (
  -- In alphabetical order the health gauges are the duration, the last success and up.
  SELECT instance, scraped_at, scrape_id, list(value ORDER BY gauge) AS health
  FROM samples WHERE gauge <> ''
  GROUP BY ALL HAVING count(*) = 3 AND count(value) = 3 AND count(DISTINCT gauge) = 3
), compared AS (
  SELECT *, health IS DISTINCT FROM lag(health) OVER in_order AS opens FROM usable
  WINDOW in_order AS (PARTITION BY instance ORDER BY scraped_at, scrape_id)
), members AS (
  SELECT *, count(*) FILTER (opens) OVER in_order AS run_id FROM compared
  WINDOW in_order AS (PARTITION BY instance ORDER BY scraped_at, scrape_id)
), sizes AS (
  SELECT instance, run_id, count(DISTINCT scrape_id) AS scrape_count,
    count(DISTINCT (metric, label_key)) FILTER (gauge = '' AND health[3] >= 1) AS series_count
  FROM members JOIN samples USING (instance, scrape_id) GROUP BY ALL
)
SELECT instance, run_id, scrape_id AS first_scrape_id, scraped_at AS finished_at,
  health[3] >= 1 AS ok, health[1] AS duration_seconds, scrape_count, series_count
FROM members JOIN sizes USING (instance, run_id)
WHERE opens
