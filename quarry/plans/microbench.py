"""Micro-benchmarks over generated integer ranges: joins, aggregations and
chains of maps and filters.

The range length is the row count of a given table, so the work grows with
the data. Each variant is reduced to a checkable number inside Spark and
all variants are unioned into one result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.aggregates import geometric_mean, mergeable_average
from quarry.sources.tables import read_table

KEY_TYPES = ["int", "long", "string", "double"]
FANOUTS = [1, 2, 4, 8, 16]
PAYLOAD_WIDTHS = [1, 16, 128, 1024]
GROUP_COUNTS = [2, 10, 100, 1000]
FILTER_DIVISORS = [100, 101, 102, 103]


def _count(df: DataFrame, variant: str, setting: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("matched_rows")).select(
        F.lit(variant).alias("variant"), F.lit(setting).alias("setting"), "matched_rows")


def join_performance(spark: SparkSession, n: int, join_hint: str | None = "merge") -> DataFrame:
    """Self-joins of ``range(n)`` by key type, match count and payload width.
    ``join_hint`` (``broadcast``, ``merge``, ``shuffle_hash``) picks the
    strategy; counts never depend on it. Both sides are sorted and merged by
    default: Spark's size estimate leaves out the copies of a row, so it would
    send up to 16 times the rows it expects through the driver."""
    ids = spark.range(n)

    def hinted(df):
        return df.hint(join_hint) if join_hint else df

    parts = []
    for t in KEY_TYPES:
        a = ids.select(F.col("id").cast(t).alias("k"))
        b = ids.select(F.col("id").cast(t).alias("k2"))
        parts.append(_count(a.join(hinted(b), F.col("k") == F.col("k2")), "key_type", t))
    for m in FANOUTS:
        copies = ids.select(F.col("id").alias("k2"), F.explode(F.sequence(F.lit(1), F.lit(m))).alias("copy"))
        parts.append(_count(ids.join(hinted(copies), F.col("id") == F.col("k2")), "fanout", str(m)))
    for w in PAYLOAD_WIDTHS:
        wide = ids.select(F.col("id").alias("k2"), F.repeat(F.lit("x"), w).alias("payload"))
        left = ids.select("id", F.repeat(F.lit("x"), w).alias("payload_l"))
        parts.append(_count(left.join(hinted(wide), F.col("id") == F.col("k2")), "payload", str(w)))
    return reduce(DataFrame.unionByName, parts)


def aggregation_performance(spark: SparkSession, n: int) -> DataFrame:
    """``avg(b) group by a`` over ``range(n)`` with ``a = i mod g``."""
    ids = spark.range(n)
    parts = [ids.groupBy(F.pmod(F.col("id"), F.lit(g)).alias("a"))
             .agg(F.avg("id").alias("avg_b"))
             .select(F.lit(g).cast("int").alias("groups"), "a", "avg_b")
             for g in GROUP_COUNTS]
    return reduce(DataFrame.unionByName, parts)


def dataset_performance(spark: SparkSession, n: int) -> DataFrame:
    """Four chained ``+1`` maps, four chained modulo filters, and a mean
    from mergeable partial buffers, each reduced to rows and a total."""
    ids = spark.range(n)
    mapped = ids
    for _ in range(4):
        mapped = mapped.select((F.col("id") + 1).alias("id"))
    filtered = ids
    for d in FILTER_DIVISORS:
        filtered = filtered.filter(F.pmod(F.col("id"), F.lit(d)) != 0)
    rows_total = [
        mapped.agg(F.count(F.lit(1)).alias("rows"), F.sum("id").cast("double").alias("total"))
        .select(F.lit("map_chain").alias("variant"), "rows", "total"),
        filtered.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("id"), F.lit(0)).cast("double").alias("total"))
        .select(F.lit("filter_chain").alias("variant"), "rows", "total"),
        mergeable_average(ids, "id").select(F.lit("average").alias("variant"), F.lit(n).cast("bigint").alias("rows"),
                                            F.col("mean").alias("total")),
    ]
    return reduce(DataFrame.unionByName, rows_total)


def store_price_geometric_mean(store_sales: DataFrame) -> DataFrame:
    """Geometric mean of unit sales price per store (NULL store included)."""
    return store_sales.groupBy("ss_store_sk").agg(
        F.count("ss_sales_price").alias("n"), geometric_mean(F.col("ss_sales_price")).alias("geo_mean"))


def _rows(spark: SparkSession, root: str) -> int:
    return read_table(spark, root, "store_sales").count()


def run_join_performance(spark: SparkSession, root: str) -> DataFrame:
    return join_performance(spark, _rows(spark, root))


def run_aggregation_performance(spark: SparkSession, root: str) -> DataFrame:
    return aggregation_performance(spark, _rows(spark, root))


def run_dataset_performance(spark: SparkSession, root: str) -> DataFrame:
    return dataset_performance(spark, _rows(spark, root))


def run_geometric_mean(spark: SparkSession, root: str) -> DataFrame:
    return store_price_geometric_mean(read_table(spark, root, "store_sales"))


def run_join_key_types(spark: SparkSession, root: str) -> DataFrame:
    """Self-joins on the id cast to int, long, string and double."""
    return run_join_performance(spark, root).filter(F.col("variant") == "key_type")


def run_join_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Joins with 1 to 16 matches per key."""
    return run_join_performance(spark, root).filter(F.col("variant") == "fanout")


def run_join_wide_rows(spark: SparkSession, root: str) -> DataFrame:
    """Joins of rows carrying payloads of 1 to 1,024 characters."""
    return run_join_performance(spark, root).filter(F.col("variant") == "payload")


def run_many_groups(spark: SparkSession, root: str) -> DataFrame:
    """Grouped averages with 10 to 1,000 groups."""
    return run_aggregation_performance(spark, root).filter(F.col("groups") > 2)


def run_two_groups(spark: SparkSession, root: str) -> DataFrame:
    """Grouped average with two very large groups."""
    return run_aggregation_performance(spark, root).filter(F.col("groups") == 2)
