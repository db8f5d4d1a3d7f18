"""Key-value benchmarks: aggregate by key, total order by key, and counts.

The total order assigns every row its 1-based global position without a
single-partition window: rows are range-partitioned on the key and sorted
within partitions, the sorted run is checkpointed once, and each row's
position is its rank inside its partition plus the row count of all earlier
partitions (a table with one row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import read_table


def kv_aggregate(df: DataFrame, key: str, value: str, key_as_string: bool = False) -> DataFrame:
    """Per key: number of pairs and the sum of non-NULL values."""
    k = F.col(key).cast("string") if key_as_string else F.col(key)
    return df.groupBy(k.alias("key")).agg(F.count(F.lit(1)).alias("pairs"), F.sum(value).alias("value_sum"))


def kv_count(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """All rows and the rows where ``predicate`` is true, in one scan."""
    predicate = predicate if predicate is not None else (F.col("ss_quantity") > 50)
    return df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(predicate).alias("filtered_rows"))


def with_global_position(df: DataFrame, keys: list[str], partitions: int | None = None,
                         position_col: str = "pos") -> DataFrame:
    """Sort ``df`` by ``keys`` and number the rows 1..n in that order."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)
               .checkpoint(eager=True))
    tagged = ordered.select("*", F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_mono"))
    tagged = tagged.withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        F.col("_part").alias("_opart"),
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), F.col("_part") == F.col("_opart"))
            .select((F.col("_offset") + F.col("_local") + F.lit(1)).alias(position_col), *df.columns))


def kv_sort(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Every row once with its position in ascending key order."""
    return with_global_position(df, keys, partitions)


def run_kv_aggregate(spark: SparkSession, root: str) -> DataFrame:
    return kv_aggregate(read_table(spark, root, "store_sales"), "ss_item_sk", "ss_net_paid")


def run_kv_count(spark: SparkSession, root: str) -> DataFrame:
    return kv_count(read_table(spark, root, "store_sales"))


def run_kv_sort(spark: SparkSession, root: str) -> DataFrame:
    sales = read_table(spark, root, "store_sales").select("ss_ticket_number", "ss_item_sk", "ss_net_paid")
    return kv_sort(sales, ["ss_ticket_number", "ss_item_sk"])
