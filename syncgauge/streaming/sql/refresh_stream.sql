WITH clock AS (SELECT max(scraped_at) AS as_of FROM scrapes)
SELECT (SELECT as_of FROM clock) AS as_of, *
FROM ({{snapshot_at_clock}})
WHERE EXISTS (SELECT 1 FROM scrapes)
