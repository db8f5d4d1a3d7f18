"""Reports on the weekly stock counts of the warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import day_key_between
from quarry.sources.tables import Tables


def lines_beyond_stock(lines: DataFrame, stock: DataFrame, keys: list[str]) -> DataFrame:
    """How many ``lines`` (keys, quantity, promotion) ask for more than each row
    of ``stock`` (keys, warehouse, on_hand) holds: (keys, warehouse, no_promo,
    promo, total_cnt), without combinations that never occur.

    Lines are counted by quantity first. Sorted from the largest quantity down,
    the running count at a stock row is the number of lines that exceed it, so no
    pair of a line and a stock row is ever built.
    """
    asked = lines.filter("quantity is not null").groupBy(*keys, "quantity").agg(
        F.count_if(F.col("promotion").isNull()).alias("no_promo"), F.count("promotion").alias("promo"))
    held = stock.filter("on_hand is not null").groupBy(*keys, "warehouse", F.col("on_hand").alias("quantity")).agg(F.count(F.lit(1)).alias("counts"))
    larger = Window.partitionBy(*keys).orderBy(F.desc("quantity")).rangeBetween(Window.unboundedPreceding, -1)
    compared = asked.unionByName(held, allowMissingColumns=True).select(
        *keys, "warehouse", "counts", *(F.sum(name).over(larger).alias(name) for name in ("no_promo", "promo")))
    return compared.filter("counts is not null and promo is not null").groupBy(*keys, "warehouse").agg(
        *(F.sum(F.col(name) * F.col("counts")).alias(name) for name in ("no_promo", "promo"))).withColumn(
        "total_cnt", F.col("no_promo") + F.col("promo"))


def late_lines_beyond_stock(catalog_sales: DataFrame, inventory: DataFrame, item: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Catalog lines of 1999 shipped over five days late for which a warehouse
    had too little stock in the week of the sale, by item description."""
    days = date_dim.select("d_date_sk", "d_week_seq")
    late = catalog_sales.filter(day_key_between(F.col("cs_sold_date_sk"), "1999-01-01", "1999-12-31")
                                & (F.col("cs_ship_date_sk") - F.col("cs_sold_date_sk") > 5))
    lines = late.join(days, F.col("cs_sold_date_sk") == F.col("d_date_sk")).select(
        F.col("cs_item_sk").alias("i_item_sk"), "d_week_seq", F.col("cs_quantity").alias("quantity"), F.col("cs_promo_sk").alias("promotion"))
    counted = inventory.filter(day_key_between(F.col("inv_date_sk"), "1998-12-26", "2000-01-07"))
    stock = counted.join(days, F.col("inv_date_sk") == F.col("d_date_sk")).select(
        F.col("inv_item_sk").alias("i_item_sk"), "d_week_seq", F.col("inv_warehouse_sk").alias("warehouse"), F.col("inv_quantity_on_hand").alias("on_hand"))
    return lines_beyond_stock(lines, stock, ["i_item_sk", "d_week_seq"]).join(item.select("i_item_sk", "i_item_desc"), "i_item_sk").groupBy(
        "i_item_desc", F.col("warehouse").alias("inv_warehouse_sk"), "d_week_seq").agg(
        *(F.sum(name).alias(name) for name in ("no_promo", "promo", "total_cnt")))


def fluctuating_stock(inventory: DataFrame, item: DataFrame, least_in_january: float = 1.0) -> DataFrame:
    """Items whose stock in a warehouse varied by more than its mean in January
    and February 2001. Both months come from one pass and one aggregation."""
    months = {"1": ("2001-01-01", "2001-01-31"), "2": ("2001-02-01", "2001-02-28")}
    held = {m: F.when(day_key_between(F.col("inv_date_sk"), *days), F.col("inv_quantity_on_hand")) for m, days in months.items()}
    statistics = [f(held[m]).alias(f"{name}{m}") for m in months for name, f in (("mean", F.avg), ("deviation", F.stddev_samp))]
    cov = {m: F.try_divide(F.col(f"deviation{m}"), F.col(f"mean{m}")) for m in months}
    return (inventory.filter(day_key_between(F.col("inv_date_sk"), "2001-01-01", "2001-02-28"))
            .groupBy(F.col("inv_warehouse_sk").alias("w_warehouse_sk"), F.col("inv_item_sk").alias("i_item_sk")).agg(*statistics)
            .join(item, "i_item_sk", "left_semi").filter((cov["1"] > least_in_january) & (cov["2"] > 1))
            .select("w_warehouse_sk", "i_item_sk", "mean1", cov["1"].alias("cov1"), "mean2", cov["2"].alias("cov2")))


def stocked_items(item: DataFrame, inventory: DataFrame, sold: DataFrame, prices: tuple[int, int], days: tuple[str, str]) -> DataFrame:
    """Items in a price band with 100 to 500 pieces in a warehouse on one of the
    ``days``, that ``sold`` (i_item_sk) names at least once."""
    held = inventory.filter(day_key_between(F.col("inv_date_sk"), *days) & F.col("inv_quantity_on_hand").between(100, 500)).select(
        F.col("inv_item_sk").alias("i_item_sk"))
    return item.filter(F.col("i_current_price").between(*prices)).join(held, "i_item_sk", "left_semi").join(
        sold, "i_item_sk", "left_semi").select("i_item_id", "i_item_desc", "i_current_price").distinct()


def run_late_lines_beyond_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return late_lines_beyond_stock(t.catalog_sales, t.inventory, t.item, t.date_dim)


def run_fluctuating_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fluctuating_stock(t.inventory, t.item)


def run_strongly_fluctuating_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fluctuating_stock(t.inventory, t.item, 1.5)


def run_stocked_catalog_items(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stocked_items(t.item, t.inventory, t.catalog_sales.select(F.col("cs_item_sk").alias("i_item_sk")), (68, 98), ("2000-02-01", "2000-04-01"))


def run_stocked_store_items(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stocked_items(t.item, t.inventory, t.store_sales.select(F.col("ss_item_sk").alias("i_item_sk")), (62, 92), ("2000-05-25", "2000-07-24"))
