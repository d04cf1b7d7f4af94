WITH runs AS (
  SELECT *, count(*) FILTER (ok) OVER in_order AS outage,
    lag(finished_at) OVER in_order AS previous_at, lead(finished_at) OVER in_order AS next_at
  FROM collection_runs
  WINDOW in_order AS (PARTITION BY instance ORDER BY run_id)
), outages AS (
  SELECT instance, min(run_id) AS first_run_id, first(finished_at ORDER BY run_id) AS started_at,
    first(error_class ORDER BY run_id) AS first_error, count(*) AS failed_runs,
    first(previous_at ORDER BY run_id) AS last_success_at,
    last(next_at ORDER BY run_id) AS recovered_at,
    date_diff(
      'microsecond', last_success_at, coalesce(recovered_at, last(finished_at ORDER BY run_id))
    ) / 1e6 AS age
  FROM runs WHERE NOT ok GROUP BY instance, outage
)
SELECT * EXCLUDE (age), if(age < 0, 0, age) AS stale_seconds FROM outages
