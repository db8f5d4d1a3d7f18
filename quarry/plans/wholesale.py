"""Order reports on nested records: parts with their suppliers, and customers
with their orders and lines.

What can be decided inside one part or one order is decided there, by array
functions, so it needs no join and no shuffle.
"""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_work_dir
from quarry.plans.tpch import revenue
from quarry.sources.tables import Tables

# Bands of brand, containers, quantities and largest size for :func:`banded_revenue`.
BANDS = (
    ("Brand#12", ("SM CASE", "SM BOX", "SM PACK", "SM PKG"), 1, 11, 5),
    ("Brand#23", ("MED BAG", "MED BOX", "MED PKG", "MED PACK"), 10, 20, 10),
    ("Brand#34", ("LG CASE", "LG BOX", "LG PACK", "LG PKG"), 20, 30, 15),
)


def order_lines(customers: DataFrame, *columns: str) -> DataFrame:
    """One row per order line with the given columns of its customer and order."""
    return customers.select("*", F.explode("orders").alias("o")).select("*", "o.*").select(*columns, F.explode("lines").alias("l")).select(*columns, "l.*")


def stock_entries(parts: DataFrame, *columns: str) -> DataFrame:
    """One row per part and supplier with the given columns of the part."""
    return parts.select(*columns, F.explode("suppliers").alias("s")).select(*columns, "s.*")


def suppliers_of(parts: DataFrame) -> DataFrame:
    """Each supplier once, as stored under its parts."""
    return stock_entries(parts).groupBy("s_suppkey").agg(
        *(F.any_value(name).alias(name) for name in ("s_name", "s_address", "s_nationkey")))


def nation_key(nation: DataFrame, name: str) -> DataFrame:
    return nation.filter(F.col("n_name") == name).select(F.col("n_nationkey").alias("s_nationkey"))


def store_stock(parts: DataFrame, buckets: int | None = None) -> DataFrame:
    """Write the stock entries as a table in buckets by part and supplier, and
    read it. Joins on both keys then move only the other side. The table lies in
    the session's work folder; its catalog entry has a name of its own."""
    spark = parts.sparkSession
    name = f"stock_entries_{uuid4().hex}"
    entries = stock_entries(parts, "p_partkey", "p_name").select(
        "p_partkey", "p_name", "s_suppkey", "s_name", "s_address", "s_nationkey", "ps_availqty", "ps_supplycost")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (entries.repartition(buckets, "p_partkey", "s_suppkey").write.bucketBy(buckets, "p_partkey", "s_suppkey").sortBy("p_partkey", "s_suppkey")
     .option("path", new_work_dir(spark, "stock-entries")).saveAsTable(name))
    return spark.table(name)


def profit_by_nation(stock: DataFrame, customers: DataFrame, nation: DataFrame, part_name: str = "green") -> DataFrame:
    """Profit on parts whose name holds a word, by supplier nation and order year.
    ``stock`` comes from :func:`store_stock`."""
    chosen = stock.filter(F.col("p_name").contains(part_name))
    lines = order_lines(customers, "o_orderdate").select(
        F.year("o_orderdate").alias("o_year"), F.col("l_partkey").alias("p_partkey"), F.col("l_suppkey").alias("s_suppkey"),
        "l_quantity", revenue().alias("earned"))
    profit = F.col("earned") - F.col("ps_supplycost") * F.col("l_quantity")
    totals = lines.join(chosen, ["p_partkey", "s_suppkey"]).groupBy("s_nationkey", "o_year").agg(F.sum(profit).alias("sum_profit"))
    return totals.join(nation, F.col("s_nationkey") == F.col("n_nationkey")).groupBy(F.col("n_name").alias("nation"), "o_year").agg(
        F.sum("sum_profit").cast("decimal(37,4)").alias("sum_profit"))


def excess_stock(stock: DataFrame, customers: DataFrame, nation: DataFrame) -> DataFrame:
    """Suppliers of NATION_3 with over half a year's demand of a forest part in stock."""
    shipped = order_lines(customers).filter(F.year("l_shipdate") == 1994).groupBy(
        F.col("l_partkey").alias("p_partkey"), F.col("l_suppkey").alias("s_suppkey")).agg(F.sum("l_quantity").alias("demand"))
    local = stock.filter(F.col("p_name").startswith("forest")).join(F.broadcast(nation_key(nation, "NATION_3")), "s_nationkey", "left_semi")
    return shipped.join(local, ["p_partkey", "s_suppkey"]).filter(2 * F.col("ps_availqty") > F.col("demand")).groupBy("s_suppkey").agg(
        F.any_value("s_name").alias("s_name"), F.any_value("s_address").alias("s_address"))


def market_share(parts: DataFrame, customers: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Share of NATION_6's suppliers in American sales of one type of part, by year."""
    american = nation.join(region.filter("r_name = 'AMERICA'"), F.col("n_regionkey") == F.col("r_regionkey")).select(F.col("n_nationkey").alias("c_nationkey"))
    buyers = customers.join(american, "c_nationkey", "left_semi")
    lines = order_lines(buyers, "o_orderdate").filter(F.col("o_orderdate").between(date(1995, 1, 1), date(1996, 12, 31))).join(
        parts.filter("p_type = 'ECONOMY ANODIZED STEEL'").select(F.col("p_partkey").alias("l_partkey")), "l_partkey", "left_semi")
    volumes = lines.groupBy(F.year("o_orderdate").alias("o_year"), F.col("l_suppkey").alias("s_suppkey")).agg(F.sum(revenue()).alias("volume"))
    own = suppliers_of(parts).join(nation_key(nation, "NATION_6"), "s_nationkey").select("s_suppkey", F.lit(True).alias("own"))
    share = F.coalesce(F.sum(F.when(F.col("own"), F.col("volume"))), F.lit(0)).cast("double") / F.sum("volume").cast("double")
    return volumes.join(own, "s_suppkey", "left").groupBy("o_year").agg(share.alias("mkt_share"))


def cheapest_suppliers(parts: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """The cheapest European suppliers of each brass part of size 15; ties stay.
    They are picked inside the part's own list."""
    nations = nation.join(region.filter("r_name = 'EUROPE'"), F.col("n_regionkey") == F.col("r_regionkey")).agg(
        F.map_from_entries(F.collect_list(F.struct("n_nationkey", "n_name"))).alias("names"))
    chosen = parts.filter((F.col("p_size") == 15) & F.col("p_type").endswith("BRASS")).crossJoin(F.broadcast(nations))
    near = chosen.withColumn("near", F.filter("suppliers", lambda s: F.map_contains_key("names", s["s_nationkey"])))
    lowest = near.withColumn("lowest", F.array_min(F.transform("near", lambda s: s["ps_supplycost"])))
    kept = lowest.select("p_partkey", "p_mfgr", "names", F.explode(F.filter("near", lambda s: s["ps_supplycost"] == F.col("lowest"))).alias("s"))
    return kept.select("s.s_acctbal", "s.s_name", F.element_at("names", F.col("s.s_nationkey")).alias("n_name"), "p_partkey", "s.s_suppkey",
                       "p_mfgr", "s.s_address", "s.s_phone", "s.s_comment")


def valuable_stock(parts: DataFrame, nation: DataFrame) -> DataFrame:
    """Parts that hold over 0.01 % of the stock value at suppliers of NATION_7."""
    by_part = stock_entries(parts, "p_partkey").join(nation_key(nation, "NATION_7"), "s_nationkey", "left_semi").groupBy(
        F.col("p_partkey").alias("ps_partkey")).agg(F.sum(F.col("ps_supplycost") * F.col("ps_availqty")).alias("value"))
    all_parts = by_part.agg(F.sum("value").alias("all_value"))
    return by_part.crossJoin(F.broadcast(all_parts)).filter(F.col("value") * 10_000 > F.col("all_value")).select(
        "ps_partkey", F.col("value").cast("decimal(33,2)").alias("value"))


def suppliers_without_complaints(parts: DataFrame) -> DataFrame:
    """Suppliers per brand, type and size, without those that customers complain of."""
    chosen = parts.filter((F.col("p_brand") != "Brand#45") & ~F.col("p_type").startswith("MEDIUM POLISHED")
                          & F.col("p_size").isin(49, 14, 23, 45, 19, 3, 36, 9))
    keys = ["p_brand", "p_type", "p_size"]
    complained = F.coalesce(F.col("s_comment").rlike("(?s)Customer.*Complaints"), F.lit(False))
    return stock_entries(chosen, *keys).filter(~complained).groupBy(*keys).agg(F.countDistinct("s_suppkey").alias("supplier_cnt"))


def small_order_loss(parts: DataFrame, customers: DataFrame) -> DataFrame:
    """Yearly revenue from lines with under a fifth of their part's mean quantity.
    Lines are summed by part and quantity, so a popular part is a few rows."""
    chosen = parts.filter("p_brand = 'Brand#23' and p_container = 'MED BOX'").select(F.col("p_partkey").alias("l_partkey"))
    sizes = order_lines(customers).join(chosen, "l_partkey", "left_semi").filter("l_quantity is not null").groupBy("l_partkey", "l_quantity").agg(
        F.count(F.lit(1)).alias("n"), F.sum("l_extendedprice").alias("price"))
    means = sizes.groupBy("l_partkey").agg(F.sum(F.col("n") * F.col("l_quantity")).alias("pieces"), F.sum("n").alias("lines"))
    small = sizes.join(means, "l_partkey").filter(5 * F.col("l_quantity") * F.col("lines") < F.col("pieces"))
    return small.agg((F.sum("price").cast("double") / 7).alias("avg_yearly"))


def banded_revenue(parts: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue from air deliveries in person in three bands of parts and quantities."""
    def fits(test) -> Column:
        found = F.lit(False)
        for band in BANDS:
            found |= test(*band)
        return found
    air = F.col("l_shipmode").isin("AIR", "AIR REG") & (F.col("l_shipinstruct") == "DELIVER IN PERSON")
    lines = order_lines(customers).filter(air & fits(lambda brand, containers, low, high, size: F.col("l_quantity").between(low, high)))
    chosen = parts.filter(fits(lambda brand, containers, low, high, size: (F.col("p_brand") == brand)
                               & F.col("p_container").isin(*containers) & F.col("p_size").between(1, size)))
    both = lines.join(chosen, F.col("l_partkey") == F.col("p_partkey")).filter(
        fits(lambda brand, containers, low, high, size: (F.col("p_brand") == brand) & F.col("l_quantity").between(low, high)))
    return both.agg(F.sum(revenue()).cast("decimal(36,4)").alias("revenue"))


def lone_late_suppliers(parts: DataFrame, customers: DataFrame, nation: DataFrame) -> DataFrame:
    """Suppliers of NATION_20 who alone kept orders with several suppliers waiting.
    Whether a supplier is the only late one is seen inside the order."""
    orders = customers.select(F.explode("orders").alias("o")).select("o.*").filter("o_orderstatus = 'F'")
    late = F.filter("lines", lambda x: (x["l_receiptdate"] > x["l_commitdate"]) & x["l_suppkey"].isNotNull())
    keys = F.array_distinct(F.transform("late", lambda x: x["l_suppkey"]))
    others = F.exists("lines", lambda x: x["l_suppkey"] != F.col("s_suppkey"))
    waiting = orders.select("lines", late.alias("late")).filter(F.size(keys) == 1).withColumn("s_suppkey", F.col("late")[0]["l_suppkey"]).filter(others)
    counts = waiting.groupBy("s_suppkey").agg(F.sum(F.size("late")).alias("numwait"))
    local = suppliers_of(parts).join(nation_key(nation, "NATION_20"), "s_nationkey", "left_semi")
    return counts.join(local, "s_suppkey").select("s_suppkey", "s_name", "numwait")


def idle_customers(customers: DataFrame) -> DataFrame:
    """Well-funded customers without orders, by the country code of their phone."""
    listed = customers.select(F.substring("c_phone", 1, 2).alias("cntrycode"), "c_acctbal", (F.coalesce(F.size("orders"), F.lit(0)) <= 0).alias("idle")).filter(
        F.col("cntrycode").isin("13", "31", "23", "29", "30", "18", "17"))
    mean = listed.filter("c_acctbal > 0").agg(F.sum("c_acctbal").alias("all_balances"), F.count(F.lit(1)).alias("n"))
    return listed.filter("idle").crossJoin(F.broadcast(mean)).filter(F.col("c_acctbal") * F.col("n") > F.col("all_balances")).groupBy("cntrycode").agg(
        F.count(F.lit(1)).alias("numcust"), F.sum("c_acctbal").alias("totacctbal"))


def run_profit_by_nation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return profit_by_nation(store_stock(t.wholesale_part), t.wholesale_customer, t.nation)


def run_excess_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return excess_stock(store_stock(t.wholesale_part), t.wholesale_customer, t.nation)


def run_market_share(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return market_share(t.wholesale_part, t.wholesale_customer, t.nation, t.region)


def run_cheapest_suppliers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cheapest_suppliers(t.wholesale_part, t.nation, t.region)


def run_valuable_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return valuable_stock(t.wholesale_part, t.nation)


def run_suppliers_without_complaints(spark: SparkSession, root: str) -> DataFrame:
    return suppliers_without_complaints(Tables(spark, root).wholesale_part)


def run_small_order_loss(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return small_order_loss(t.wholesale_part, t.wholesale_customer)


def run_banded_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return banded_revenue(t.wholesale_part, t.wholesale_customer)


def run_lone_late_suppliers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lone_late_suppliers(t.wholesale_part, t.wholesale_customer, t.nation)


def run_idle_customers(spark: SparkSession, root: str) -> DataFrame:
    return idle_customers(Tables(spark, root).wholesale_customer)
