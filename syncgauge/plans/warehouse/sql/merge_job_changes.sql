SELECT job_id AS id, config_id, scope, config_type, status, created_at, updated_at,
  change_id AS last_change_id
FROM job_changes
QUALIFY op <> 'delete' AND 1 = row_number() OVER (PARTITION BY job_id ORDER BY change_id DESC)
UNION ALL
SELECT *, NULL FROM jobs WHERE id NOT IN (SELECT job_id FROM job_changes)
