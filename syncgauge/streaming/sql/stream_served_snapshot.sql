SELECT instance, run_id, metric, label_key, value FROM ({{current_rows}})
