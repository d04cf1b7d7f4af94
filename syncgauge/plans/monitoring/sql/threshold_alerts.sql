SELECT rule_name, instance, metric, label_key, value, threshold
FROM ({{last_good_snapshot}}) JOIN alert_rules USING (metric)
WHERE {{breaks_rule}}
