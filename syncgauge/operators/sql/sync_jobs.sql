-- The jobs that are syncs.
SELECT * FROM ({{timed_jobs}}) WHERE [lower(scope), lower(config_type)] = ['sync', 'sync']
