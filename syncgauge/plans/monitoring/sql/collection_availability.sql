WITH runs AS (
  SELECT *, finished_at::DATE AS run_day, date_diff(
    'microsecond', lag(finished_at) OVER (PARTITION BY instance ORDER BY run_id), finished_at
  ) / 1e6 AS gap
  FROM collection_runs
), errors AS (
  SELECT instance, run_day, error_class AS top_error FROM runs
  WHERE NOT ok AND error_class IS NOT NULL
  GROUP BY instance, run_day, error_class
  QUALIFY 1 = row_number() OVER (PARTITION BY instance, run_day ORDER BY count(*) DESC, error_class)
)
SELECT instance, run_day, count(*) AS run_count, count(*) FILTER (NOT ok) AS failed_runs,
  avg(ok::INT) AS availability, avg(duration_seconds) AS mean_duration_seconds,
  max(duration_seconds) AS max_duration_seconds, top_error,
  max(if(gap < 0, 0, gap)) AS longest_gap_seconds
FROM runs LEFT JOIN errors USING (instance, run_day)
GROUP BY ALL
