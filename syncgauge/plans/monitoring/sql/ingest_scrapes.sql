SELECT scrape_id, instance, scraped_at, metric,
  '{' || coalesce(array_to_string(list_sort([
    '"' || pair[1] || '":' || replace(replace(pair[2], chr(9), '\t'), chr(13), '\r')
    FOR pair IN list_zip(label_names, quoted_values)
  ]), ','), '') || '}' AS label_key,
  last(value ORDER BY line_no) AS value
FROM ({{scraped_lines}})
GROUP BY ALL
