SELECT instance, run_id, collected_at, metric, label_key, value
FROM ({{published_rows}})
WHERE value IS NOT NULL AND regexp_full_match(metric, 'elt_(running_jobs|sync_failed_last_[0-9]+h)')
