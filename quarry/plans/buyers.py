"""Reports on what the same customers buy in the store, by catalog and on the web."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import day_key_between, julian_day
from quarry.operators.prefilter import prefilter
from quarry.plans.channels import CHANNELS
from quarry.sources.tables import Tables

BUYERS = {"ss": "ss_customer_sk", "cs": "cs_bill_customer_sk", "ws": "ws_bill_customer_sk"}


def customer_lines(t: Tables, prefixes: list[str], first: str, last: str, **columns: Callable[[str], Column]) -> DataFrame:
    """Lines with a known buyer sold by some channels in a range of days: the
    ``channel`` prefix, ``c_customer_sk`` and ``columns``, given by the prefix."""
    return reduce(DataFrame.unionAll, (
        t[CHANNELS[p]].filter(day_key_between(F.col(f"{p}_sold_date_sk"), first, last) & F.col(BUYERS[p]).isNotNull()).select(
            F.lit(p).alias("channel"), F.col(BUYERS[p]).alias("c_customer_sk"), *(column(p).alias(name) for name, column in columns.items()))
        for p in prefixes))


def growth_leaders(t: Tables, leader: str, others: list[str], value: Callable[[str], Column]) -> DataFrame:
    """Customers whose spending in one channel grew from 2001 to 2002 by a larger
    factor than in each of the ``others``. One aggregation serves all channels
    and years; factors are compared as products, without a division."""
    lines = customer_lines(t, [leader, *others], "2001-01-01", "2002-12-31", value=value,
                           later=lambda p: F.col(f"{p}_sold_date_sk") >= julian_day("2002-01-01"))
    sums, complete = [], F.lit(True)
    for p in (leader, *others):
        for year, later in ((2001, ~F.col("later")), (2002, F.col("later"))):
            here = (F.col("channel") == p) & later
            sums += [F.coalesce(F.sum(F.when(here, F.col("value"))), F.lit(0)).alias(f"{p}_{year}"), F.count_if(here).alias(f"{p}_{year}_lines")]
            complete &= F.col(f"{p}_{year}_lines") > 0
        complete &= F.col(f"{p}_2001") > 0
    for p in others:
        complete &= F.col(f"{leader}_2002") * F.col(f"{p}_2001") > F.col(f"{p}_2002") * F.col(f"{leader}_2001")
    return lines.groupBy("c_customer_sk").agg(*sums).filter(complete).select("c_customer_sk")


def frequent_items(store_sales: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Items sold on more than four store lines in a month of 2000 to 2003."""
    months = date_dim.select(F.col("d_date_sk").alias("ss_sold_date_sk"), "d_month_seq")
    return (store_sales.filter(day_key_between(F.col("ss_sold_date_sk"), "2000-01-01", "2003-12-31")).join(months, "ss_sold_date_sk")
            .groupBy("ss_item_sk", "d_month_seq").agg(F.count(F.lit(1)).alias("n")).filter("n > 4").select(F.col("ss_item_sk").alias("i_item_sk")).distinct())


def best_customers(store_sales: DataFrame) -> DataFrame:
    """Customers who spent over three times the mean in the store."""
    totals = store_sales.filter("ss_customer_sk is not null").groupBy(F.col("ss_customer_sk").alias("c_customer_sk")).agg(
        F.sum(F.col("ss_quantity") * F.col("ss_sales_price")).alias("spent")).filter("spent is not null")
    mean = totals.agg(F.sum("spent").alias("all_spent"), F.count(F.lit(1)).alias("n"))
    return totals.crossJoin(F.broadcast(mean)).filter(F.col("spent") * F.col("n") > 3 * F.col("all_spent")).select("c_customer_sk")


def purchases_of_best_customers(t: Tables, pruned: bool = True) -> DataFrame:
    """What the best store customers paid in 2000, by catalog and web, for items
    that sell frequently in the store. Lines of other customers are dropped
    before they are shuffled, unless ``pruned`` is false; the result is the same."""
    best = best_customers(t.store_sales)
    lines = customer_lines(t, ["cs", "ws"], "2000-01-01", "2000-12-31", i_item_sk=lambda p: F.col(f"{p}_item_sk"),
                           value=lambda p: F.col(f"{p}_quantity") * F.col(f"{p}_list_price"))
    if pruned:
        lines = prefilter(lines, "c_customer_sk", best, "c_customer_sk")
    bought = lines.groupBy("c_customer_sk", "i_item_sk").agg(F.sum("value").alias("value"))
    return (bought.join(best, "c_customer_sk", "left_semi").join(frequent_items(t.store_sales, t.date_dim), "i_item_sk", "left_semi")
            .groupBy("c_customer_sk").agg(F.sum("value").cast("decimal(28,2)").alias("sales")))


def customers_by_revenue(t: Tables) -> DataFrame:
    """Catalog and web buyers of December 1998 by what they spent in the store in
    the three months after, in steps of 50."""
    bought = customer_lines(t, ["cs", "ws"], "1998-12-01", "1998-12-31").select("c_customer_sk").distinct()
    spent = customer_lines(t, ["ss"], "1999-01-01", "1999-03-31", price=lambda p: F.col("ss_ext_sales_price")).groupBy("c_customer_sk").agg(
        F.sum("price").alias("revenue"))
    return spent.join(bought, "c_customer_sk", "left_semi").groupBy((F.col("revenue") / 50).cast("bigint").alias("segment")).agg(
        F.count(F.lit(1)).alias("num_customers")).withColumn("segment_base", F.col("segment") * 50)


def run_catalog_growth(spark: SparkSession, root: str) -> DataFrame:
    """Growth of the lines' profit at list price. Its division by two leaves the comparison as it is."""
    return growth_leaders(Tables(spark, root), "cs", ["ss", "ws"], lambda p: (
        F.col(f"{p}_ext_list_price") - F.col(f"{p}_ext_wholesale_cost") - F.col(f"{p}_ext_discount_amt") + F.col(f"{p}_ext_sales_price")))


def run_web_growth_at_list_price(spark: SparkSession, root: str) -> DataFrame:
    return growth_leaders(Tables(spark, root), "ws", ["ss"], lambda p: F.col(f"{p}_ext_list_price") - F.col(f"{p}_ext_discount_amt"))


def run_web_growth_of_payments(spark: SparkSession, root: str) -> DataFrame:
    return growth_leaders(Tables(spark, root), "ws", ["ss"], lambda p: F.col(f"{p}_net_paid"))


def run_purchases_of_best_customers(spark: SparkSession, root: str) -> DataFrame:
    return purchases_of_best_customers(Tables(spark, root))


def run_total_of_best_customers(spark: SparkSession, root: str) -> DataFrame:
    return purchases_of_best_customers(Tables(spark, root)).agg(F.sum("sales").cast("decimal(28,2)").alias("sales"))


def run_customers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return customers_by_revenue(Tables(spark, root))
