"""Intermediate tables of one run, in the folder that all executors share.

A saved table cuts the plan's lineage: if an executor is lost, later stages
read the table again instead of repeating what led to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_work_dir


class Workspace:
    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = new_work_dir(spark, purpose)
        self._saved: dict[str, str] = {}
        self._count = 0

    def save(self, name: str, table: DataFrame) -> DataFrame:
        """Write ``table`` and return a DataFrame that reads it back. An
        earlier table saved by this workspace under the same name is removed
        afterwards, so ``table`` may be derived from it."""
        self._count += 1
        path = f"{self.folder}/{name}-{self._count}"
        table.write.parquet(path)
        old = self._saved.get(name)
        self._saved[name] = path
        if old:
            self._remove(old)
        return self.spark.read.schema(table.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this workspace saved and nothing reads any more."""
        for name in names:
            if name in self._saved:
                self._remove(self._saved.pop(name))

    def _remove(self, path: str) -> None:
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


# A table with at most this many narrow rows (tens of MB) is sent to every task.
SMALL_ROWS = 500_000


def join_small(rows: DataFrame, keys: DataFrame, on: list[str], how: str) -> DataFrame:
    """Join wide ``rows`` with a saved table of keys. Few keys are sent to every
    task, so the wide rows stay where they are; many are joined by a shuffle."""
    return rows.join(F.broadcast(keys) if keys.count() <= SMALL_ROWS else keys, on, how)


# Rows of a task at least, and tasks at least, where the rows are known to be few.
TASK_ROWS, LEAST_TASKS = 5_000, 24


def few_tasks(table: DataFrame, rows: int) -> DataFrame:
    """``table`` in no more tasks than about ``rows`` rows need. Each task has a
    fixed cost, which would be most of the time of a step over few rows."""
    return table.coalesce(max(LEAST_TASKS, rows // TASK_ROWS))
