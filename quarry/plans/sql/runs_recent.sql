-- The ten latest daily runs per engine version, numbered -1 (newest) to -10.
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
)
SELECT spark_version, run_id, timestamp, start_time, database FROM recent
