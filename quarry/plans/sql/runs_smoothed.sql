-- Median runtime in seconds per recent daily run and query, iteration 1 left out.
WITH recent AS (
  SELECT spark_version, CAST(-n AS INTEGER) AS run_id, timestamp, epoch_ms(timestamp) AS start_time, database
  FROM (
    SELECT *, dense_rank() OVER (PARTITION BY spark_version ORDER BY timestamp DESC) AS n
    FROM (
      SELECT regexp_replace(configuration.sparkVersion, '-SNAPSHOT$', '') AS spark_version, timestamp,
             min(tags['database']) AS database
      FROM run_records
      WHERE tags['runtype'] = 'daily'
      GROUP BY 1, 2
    ) runs
  ) ranked
  WHERE n <= 10
),
smoothed AS (
  SELECT run_id, spark_version, database, r.name AS name,
         quantile_cont((r.analysisTime + r.optimizationTime + r.planningTime + r.executionTime) / 1000.0, 0.5) AS median_seconds
  FROM (
    SELECT timestamp, regexp_replace(configuration.sparkVersion, '-SNAPSHOT$', '') AS v, unnest(results) AS r
    FROM run_records
    WHERE tags['runtype'] = 'daily' AND iteration <> 1
  ) rr JOIN recent ON rr.timestamp = recent.timestamp AND rr.v = recent.spark_version
  GROUP BY run_id, spark_version, database, r.name
)
SELECT * FROM smoothed
