"""Product groups (brand, class and category) that all three channels sell."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import day_key_between
from quarry.plans.channels import CHANNELS
from quarry.sources.tables import Tables

GROUP = ["i_brand_id", "i_class_id", "i_category_id"]
NAMES = {"ss": "store", "cs": "catalog", "ws": "web"}
ALL_CHANNELS = (1 << len(NAMES)) - 1


def common_groups(t: Tables, periods: dict[str, tuple[str, str]]) -> DataFrame:
    """Groups of which every channel sold an item in 1999 to 2001.

    For each channel and period (first and last day within these years) there are
    the value and number of lines, such as ``store_november_sales`` and
    ``store_november_lines``. ``all_value`` and ``all_lines`` are those of every
    line of the three years, for comparisons with the mean. A bit per channel,
    joined by OR, tells which channels sell a group, so each fact is read once.
    """
    parts = []
    for bit, (p, name) in enumerate(NAMES.items()):
        day, value = F.col(f"{p}_sold_date_sk"), F.col(f"{p}_quantity") * F.col(f"{p}_list_price")
        totals = [F.sum(value).alias("all_value"), F.count(value).alias("all_lines"), F.lit(1 << bit).alias("channels")]
        for period, days in periods.items():
            inside = day_key_between(day, *days)
            totals += [F.sum(F.when(inside, value)).alias(f"{name}_{period}_sales"), F.count_if(inside).alias(f"{name}_{period}_lines")]
        parts.append(t[CHANNELS[p]].filter(day_key_between(day, "1999-01-01", "2001-12-31")).groupBy(F.col(f"{p}_item_sk").alias("i_item_sk")).agg(*totals))
    by_item = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    summed = [name for name in by_item.columns if name not in ("i_item_sk", "channels")]
    groups = by_item.join(t.item.select("i_item_sk", *GROUP), "i_item_sk", "left").groupBy(*GROUP).agg(
        F.bit_or("channels").alias("channels"), *(F.sum(name).alias(name) for name in summed))
    whole = Window.partitionBy(F.lit(0))
    return groups.withColumns({name: F.sum(name).over(whole) for name in ("all_value", "all_lines")}).filter(
        F.col("channels") == ALL_CHANNELS).dropna(subset=GROUP)


def november_sales(t: Tables) -> DataFrame:
    """Above-average sales of common groups in November 2001 by channel, with subtotals."""
    groups = common_groups(t, {"november": ("2001-11-01", "2001-11-30")})
    entries = F.array(*(F.struct(F.lit(name).alias("channel"), F.col(f"{name}_november_sales").cast("decimal(38,2)").alias("sales"),
                                 F.col(f"{name}_november_lines").alias("lines")) for name in NAMES.values()))
    kept = groups.select(*GROUP, "all_value", "all_lines", F.inline(entries)).filter(F.col("sales") * F.col("all_lines") > F.col("all_value"))
    return kept.rollup("channel", *GROUP).agg(F.sum("sales").cast("decimal(38,2)").alias("sales"), F.sum("lines").alias("number_sales"))


def week_of(day: date) -> tuple[str, str]:
    """The Sunday and Saturday around a day."""
    sunday = day - timedelta(days=day.isoweekday() % 7)
    return sunday.isoformat(), (sunday + timedelta(days=6)).isoformat()


def december_weeks(t: Tables) -> DataFrame:
    """Store sales of common groups in a December week of 2000 and of 1999, both above average."""
    groups = common_groups(t, {"this": week_of(date(2000, 12, 11)), "last": week_of(date(1999, 12, 11))})
    this, last = F.col("store_this_sales"), F.col("store_last_sales")
    return groups.filter((this * F.col("all_lines") > F.col("all_value")) & (last * F.col("all_lines") > F.col("all_value"))).select(
        *GROUP, this.cast("decimal(28,2)").alias("this_year_sales"), F.col("store_this_lines").alias("this_year_number"),
        last.cast("decimal(28,2)").alias("last_year_sales"), F.col("store_last_lines").alias("last_year_number"))


def run_november_sales(spark: SparkSession, root: str) -> DataFrame:
    return november_sales(Tables(spark, root))


def run_december_weeks(spark: SparkSession, root: str) -> DataFrame:
    return december_weeks(Tables(spark, root))
