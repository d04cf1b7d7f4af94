SELECT job_id, connection_id, records_emitted, records_committed,
  records_emitted - records_committed AS missing_records
FROM ({{sync_attempts}})
WHERE job_status = 'succeeded'
QUALIFY stated_emitted <> stated_committed AND 1 = row_number() OVER (
  PARTITION BY job_id ORDER BY finished_at DESC, started_at DESC, output DESC
)
