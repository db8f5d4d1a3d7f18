"""Total-order sort benchmark: generate fixed-width records, write them as a
globally ordered set of files, and validate such a folder.

Generation computes every value from the row number alone, so the output
does not depend on partitioning. The sort is a range repartition plus a
sort within partitions, written one file per range in range order. The
validator checks order inside each file with a window over that file's rows
(bounded by what one task wrote) and across files with one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import new_work_dir
from quarry.sources.tables import read_table

KEY_HEX_DIGITS = 20
PAYLOAD_FILL = 58


def sort_generate(spark: SparkSession, rows: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``rows`` records: row_id, a 20-hex-digit key from SHA-256 of
    ``"<seed>:<row_id>"`` and a payload of the zero-padded row id followed
    by 58 copies of a letter chosen by ``row_id mod 26``."""
    ids = spark.range(0, rows, 1, partitions) if partitions else spark.range(0, rows)
    row_id = F.col("id")
    key = F.upper(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), row_id.cast("string")), 256), 1, KEY_HEX_DIGITS))
    letter = F.char(F.lit(65) + F.pmod(row_id, F.lit(26)))
    payload = F.concat(F.lpad(row_id.cast("string"), 32, "0"), F.repeat(letter, PAYLOAD_FILL))
    return ids.select(row_id.alias("row_id"), key.alias("key"), payload.alias("payload"))


def sort_total_order(df: DataFrame, path: str, files: int, key: str = "key",
                     tiebreak: str = "row_id") -> None:
    """Write ``df`` into at most ``files`` Parquet files whose concatenation
    in file-name order is sorted by ``key`` (ties by ``tiebreak``)."""
    (df.repartitionByRange(max(1, files), key, tiebreak)
       .sortWithinPartitions(key, tiebreak)
       .write.mode("overwrite").parquet(path))


def _stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a folder with their file name and position inside the file."""
    return (spark.read.parquet(path)
            .select("*", F.col("_metadata.file_name").alias("file_name"),
                    F.col("_metadata.row_index").alias("row_in_file")))


def _file_order(rows: DataFrame) -> DataFrame:
    names = rows.select("file_name").distinct()
    return names.select("file_name", (F.row_number().over(Window.orderBy("file_name")) - 1)
                        .cast("int").alias("file_index"))


def placement(spark: SparkSession, path: str) -> DataFrame:
    """Where each row of a sorted folder landed: file index and position."""
    rows = _stored_rows(spark, path)
    return (rows.join(F.broadcast(_file_order(rows)), "file_name")
            .select("row_id", "key", "file_index", "row_in_file"))


def sort_validate(spark: SparkSession, path: str, key: str = "key", payload: str = "payload") -> DataFrame:
    """Rows, CRC-32 checksum of key+payload, and the number of consecutive
    pairs (in file-name and stored order) whose key decreases."""
    rows = _stored_rows(spark, path)
    in_file = Window.partitionBy("file_name").orderBy("row_in_file")
    inner = (rows.withColumn("_prev", F.lag(key).over(in_file))
             .groupBy("file_name")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum(F.crc32(F.concat(F.col(key), F.col(payload)).cast("binary"))).alias("crc"),
                  F.count_if(F.col("_prev") > F.col(key)).alias("inner_disorders"),
                  F.min_by(key, "row_in_file").alias("first_key"),
                  F.max_by(key, "row_in_file").alias("last_key")))
    across = Window.orderBy("file_name")
    per_file = inner.withColumn("_prev_last", F.lag("last_key").over(across))
    return per_file.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.sum("crc").cast("bigint").alias("checksum"),
        (F.coalesce(F.sum("inner_disorders"), F.lit(0))
         + F.count_if(F.col("_prev_last") > F.col("first_key"))).cast("bigint").alias("disorders"),
    ).withColumn("valid", F.col("disorders") == 0)


def _generated_for(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    rows = read_table(spark, root, "store_sales").count()
    return sort_generate(spark, rows, seed)


def run_sort_generate(spark: SparkSession, root: str) -> DataFrame:
    return _generated_for(spark, root)


def run_sort_total_order(spark: SparkSession, root: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'sorted')}/records"
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_total_order(_generated_for(spark, root), path, files)
    return placement(spark, path)


def run_sort_validate(spark: SparkSession, root: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'sorted')}/records"
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_total_order(_generated_for(spark, root), path, files)
    return sort_validate(spark, path)
