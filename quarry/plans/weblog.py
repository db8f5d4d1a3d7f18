"""Web-log benchmark queries over page ranks and user visits.

Scans push the rank and date filters into Parquet; the revenue rollups are
partial-then-final hash aggregations, so the few very frequent visitor
addresses are combined in every task before the shuffle; the visits-to-pages
join is left to the planner, with adaptive execution splitting a hot page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import date
from quarry.sources.tables import Tables, read_table


def rank_filter(rankings: DataFrame, threshold: int = 1000) -> DataFrame:
    """Pages whose rank is strictly above ``threshold``."""
    return rankings.filter(F.col("pageRank") > threshold).select("pageURL", "pageRank")


def revenue_by_prefix(uservisits: DataFrame, prefix_length: int = 8) -> DataFrame:
    """Ad revenue per leading ``prefix_length`` characters of the visitor
    address."""
    return (uservisits.groupBy(F.substring("sourceIP", 1, prefix_length).alias("ip_prefix"))
            .agg(F.sum("adRevenue").alias("total_revenue")))


def top_visitor(rankings: DataFrame, uservisits: DataFrame, after: str = "1980-01-01",
                before: str = "1980-04-01") -> DataFrame:
    """The visitor with the most ad revenue between two exclusive dates, with
    the mean rank of the pages visited."""
    visits = uservisits.filter((F.col("visitDate") > date(after)) & (F.col("visitDate") < date(before)))
    return (visits.join(rankings, F.col("destURL") == F.col("pageURL"))
            .groupBy("sourceIP")
            .agg(F.sum("adRevenue").alias("total_revenue"), F.avg("pageRank").alias("avg_page_rank"))
            .orderBy(F.desc_nulls_last("total_revenue"), "sourceIP")
            .limit(1))


def run_rank_filter(spark: SparkSession, root: str) -> DataFrame:
    return rank_filter(read_table(spark, root, "rankings"))


def run_revenue_by_prefix(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_prefix(read_table(spark, root, "uservisits"))


def run_top_visitor(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_visitor(t.rankings, t.uservisits)
