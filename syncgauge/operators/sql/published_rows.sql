-- The keyed history of the ok runs, with the time at which each run finished.
SELECT h.*, r.finished_at
FROM ({{keyed_history}}) AS h JOIN collection_runs AS r USING (instance, run_id)
WHERE r.ok
