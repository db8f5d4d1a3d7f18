-- Run type tag, configuration fields and the first query name of each run record.
SELECT timestamp, iteration, tags['runtype'] AS runtype, configuration.sparkVersion AS sparkVersion,
  configuration.sqlConf AS sqlConf, configuration.defaultParallelism AS defaultParallelism, results[1].name AS first_query
FROM run_records
