"""quarry: batch analytics on Spark DataFrames.

Reports, relational building blocks, loaders and sinks, text and sort jobs,
run-log and file-inventory analytics, data generators and MLlib workloads,
each written as a function that builds a DataFrame for Spark to plan and run.
"""

__all__ = ["session", "sources", "operators", "functions", "plans", "streaming"]
