"""Table sources and sinks: Parquet folders, delimited text, line files,
catalog registration and partitioned writes."""
