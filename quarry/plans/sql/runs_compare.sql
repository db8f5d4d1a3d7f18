-- Percent change of mean execution time between the earliest and the latest run.
WITH b AS (SELECT min(timestamp) AS t0, max(timestamp) AS t1 FROM run_records),
x AS (SELECT timestamp, unnest(results) AS r FROM run_records),
per_name AS (
  SELECT r.name AS name,
         avg(CASE WHEN timestamp = t0 THEN r.executionTime END) AS baseline_ms,
         avg(CASE WHEN timestamp = t1 THEN r.executionTime END) AS current_ms,
         stddev_samp(CASE WHEN timestamp = t0 THEN r.executionTime END) AS stddev_ms
  FROM x, b
  WHERE timestamp = t0 OR timestamp = t1
  GROUP BY r.name
)
SELECT name, baseline_ms, current_ms, stddev_ms,
       CASE WHEN baseline_ms <> 0 THEN (baseline_ms - current_ms) / baseline_ms * 100.0 END AS percent_change
FROM per_name
WHERE current_ms IS NOT NULL
