"""Reading named tables from a root folder.

A root holds one Parquet file or folder per table (``<root>/<name>.parquet``
or ``<root>/<name>``). Reads are lazy, so Catalyst prunes the columns and
pushes the filters of whatever report uses them down into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.sinks import path_exists


def table_path(spark: SparkSession, root: str, name: str) -> str:
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    if path_exists(spark, candidate):
        return candidate
    return f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read one table under ``root``."""
    return spark.read.parquet(table_path(spark, root, name))


class Tables:
    """Lazy mapping from table name to DataFrame under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
