-- Execution-time statistics per query name across all results.
SELECT r.name AS name, min(r.executionTime) AS min_ms, max(r.executionTime) AS max_ms,
       avg(r.executionTime) AS avg_ms, stddev_samp(r.executionTime) AS stddev_ms
FROM (SELECT unnest(results) AS r FROM run_records) x
GROUP BY r.name
