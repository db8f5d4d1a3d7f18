-- One row per query result of the run records, with total seconds over all five phases.
SELECT timestamp, iteration, tags['database'] AS database, configuration.sparkVersion AS spark_version,
       r.name AS name, r.executionTime AS execution_ms,
       (r.parsingTime + r.analysisTime + r.optimizationTime + r.planningTime + r.executionTime) / 1000.0 AS total_seconds,
       r.failure IS NOT NULL AS failed
FROM (SELECT timestamp, iteration, tags, configuration, unnest(results) AS r FROM run_records) x
