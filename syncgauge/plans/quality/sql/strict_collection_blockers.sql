SELECT connection_id, job_id, unnest(if(malformed, ['malformed_json'], bad_leaves)) AS fault
FROM ({{latest_syncs}})
