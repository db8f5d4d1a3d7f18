"""Writing tables: whole-table writes with overwrite or skip-if-present
semantics, and partitioned writes with optional clustering by the partition
key, NULL-key dropping and a cap on rows per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> bool:
    """Write ``df`` to ``path``. ``mode`` is ``overwrite`` or ``ignore``; with
    ``ignore`` an existing folder is left untouched. Returns whether rows
    were written."""
    if mode not in ("overwrite", "ignore"):
        raise ValueError(f"mode must be overwrite or ignore, not {mode!r}")
    if mode == "ignore" and path_exists(df.sparkSession, path):
        return False
    df.write.format(fmt).mode(mode).save(path)
    return True


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str],
                      fmt: str = "parquet", mode: str = "overwrite",
                      drop_null_keys: bool = False, cluster: bool = True,
                      max_records_per_file: int | None = None) -> bool:
    """Partitioned write.

    ``cluster`` shuffles rows by the partition columns first (a REBALANCE
    hint), so each task writes few partition folders instead of every task
    writing a file into every folder, and adaptive execution splits a hot
    partition key across several tasks instead of one.
    ``drop_null_keys`` removes rows whose partition key is NULL (otherwise
    they land in the default NULL partition). ``max_records_per_file``
    caps file size for very large partitions.
    """
    if mode not in ("overwrite", "ignore"):
        raise ValueError(f"mode must be overwrite or ignore, not {mode!r}")
    if mode == "ignore" and path_exists(df.sparkSession, path):
        return False
    if drop_null_keys:
        for c in partition_cols:
            df = df.filter(F.col(c).isNotNull())
    if cluster:
        df = df.hint("rebalance", *partition_cols)
    writer = df.write.format(fmt).mode(mode).partitionBy(*partition_cols)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.save(path)
    return True
