-- Engine version without its snapshot suffix.
SELECT timestamp, iteration, regexp_replace(configuration.sparkVersion, '-SNAPSHOT$', '') AS version FROM run_records
