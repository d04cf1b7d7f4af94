-- The keyed history of each instance's newest ok run.
SELECT * FROM ({{keyed_history}}) AS h
WHERE run_id = (SELECT max(run_id) FROM collection_runs WHERE ok AND instance = h.instance)
