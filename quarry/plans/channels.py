"""Retail reports over the store, catalog and web channels together, ticket
summaries, and web shipping; and order reports on nested customer records.

Facts are filtered by ranges of their day keys before any join, and counted or
summed before they meet names.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import day_key_between
from quarry.sources.tables import Tables

CHANNELS = {"ss": "store_sales", "cs": "catalog_sales", "ws": "web_sales"}


def channel_lines(tables: Tables, first: str, last: str) -> DataFrame:
    """(item, second, price) of the lines that any channel sold in a range of days."""
    parts = [tables[name].filter(day_key_between(F.col(f"{p}_sold_date_sk"), first, last)).select(
        F.col(f"{p}_item_sk").alias("i_item_sk"), F.col(f"{p}_sold_time_sk").alias("second"), F.col(f"{p}_ext_sales_price").alias("price"))
        for p, name in CHANNELS.items()]
    return reduce(DataFrame.unionAll, parts)


def sales_of_related_items(lines: DataFrame, item: DataFrame, key: str, chosen: Column) -> DataFrame:
    """Sales by ``key``, for keys of which at least one item is ``chosen``."""
    keys = item.filter(chosen & F.col(key).isNotNull()).select(key).distinct()
    by_item = lines.groupBy("i_item_sk").agg(F.sum("price").alias("price"))
    return (by_item.join(item.select("i_item_sk", key), "i_item_sk").join(keys, key, "left_semi")
            .groupBy(key).agg(F.sum("price").cast("decimal(27,2)").alias("total_sales")))


def brand_sales_by_minute(lines: DataFrame, item: DataFrame) -> DataFrame:
    """Brand sales by minute of the day, at breakfast and dinner time."""
    hour = F.floor(F.col("second") / 3600).cast("int")
    by_minute = lines.withColumns({"t_hour": hour, "t_minute": F.floor(F.col("second") % 3600 / 60).cast("int")}).filter(
        F.col("t_hour").between(6, 8) | F.col("t_hour").between(17, 19)).groupBy("i_item_sk", "t_hour", "t_minute").agg(F.sum("price").alias("price"))
    return by_minute.join(item.select("i_item_sk", "i_brand_id", "i_brand"), "i_item_sk").groupBy("i_brand_id", "i_brand", "t_hour", "t_minute").agg(
        F.sum("price").cast("decimal(17,2)").alias("ext_price"))


def tickets_by_size(store_sales: DataFrame, store: DataFrame, date_dim: DataFrame, days: Column, least: int, most: int) -> DataFrame:
    """Tickets of 1999 to 2001 with ``least`` to ``most`` lines on the given days."""
    chosen = date_dim.filter(F.col("d_year").between(1999, 2001) & days).select(F.col("d_date_sk").alias("ss_sold_date_sk"))
    lines = store_sales.filter(day_key_between(F.col("ss_sold_date_sk"), "1999-01-01", "2001-12-31") & F.col("ss_customer_sk").isNotNull())
    return (lines.join(chosen, "ss_sold_date_sk", "left_semi").join(store, F.col("ss_store_sk") == F.col("s_store_sk"), "left_semi")
            .groupBy(F.col("ss_customer_sk").alias("c_customer_sk"), "ss_ticket_number").agg(F.count(F.lit(1)).alias("cnt"))
            .filter(F.col("cnt").between(least, most)))


def monday_tickets(store_sales: DataFrame, store: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Coupons and profit of Monday tickets at stores with 200 to 295 employees."""
    mondays = date_dim.filter(F.col("d_year").between(1999, 2001) & (F.col("d_dow") == 1)).select(F.col("d_date_sk").alias("ss_sold_date_sk"))
    stores = store.filter(F.col("s_number_employees").between(200, 295)).select(F.col("s_store_sk").alias("ss_store_sk"), "s_city")
    lines = store_sales.filter(day_key_between(F.col("ss_sold_date_sk"), "1999-01-01", "2001-12-31") & F.col("ss_customer_sk").isNotNull())
    totals = lines.join(mondays, "ss_sold_date_sk", "left_semi").join(stores, "ss_store_sk").groupBy(
        "ss_ticket_number", "ss_customer_sk", "ss_addr_sk", "s_city").agg(
        F.sum("ss_coupon_amt").cast("decimal(17,2)").alias("amt"), F.sum("ss_net_profit").cast("decimal(17,2)").alias("profit"))
    return totals.select(F.col("ss_customer_sk").alias("c_customer_sk"), F.substring("s_city", 1, 30).alias("s_city"),
                         "ss_addr_sk", "ss_ticket_number", "amt", "profit")


def products_of_makers(item: DataFrame) -> DataFrame:
    """Products of makers that offer an item with one of two sets of attributes."""
    def has(category: str, colors: tuple, units: tuple, sizes: tuple) -> Column:
        return (F.col("i_category") == category) & F.col("i_color").isin(*colors) & F.col("i_units").isin(*units) & F.col("i_size").isin(*sizes)
    makers = item.filter(has("Apparel", ("amber", "plum"), ("Ounce", "Box"), ("medium", "extra large"))
                         | has("Home", ("teal", "rust"), ("Pound", "Gross"), ("small", "N/A"))).select("i_manufact")
    return item.join(makers, "i_manufact", "left_semi").select("i_product_name").distinct()


def shipping_delays(web_sales: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Web lines shipped in 2000 by delay since the sale, in 30-day steps."""
    keys = ["ws_warehouse_sk", "ws_ship_mode_sk", "ws_web_site_sk"]
    shipped = date_dim.filter(F.col("d_month_seq").between(1200, 1211)).select(F.col("d_date_sk").alias("ws_ship_date_sk"))
    delay = F.col("ws_ship_date_sk") - F.col("ws_sold_date_sk")
    steps = {"days_30": delay <= 30, "days_60": delay.between(31, 60), "days_90": delay.between(61, 90),
             "days_120": delay.between(91, 120), "days_over_120": delay > 120}
    return (web_sales.filter(day_key_between(F.col("ws_ship_date_sk"), "2000-01-01", "2000-12-31")).dropna(subset=keys)
            .join(shipped, "ws_ship_date_sk", "left_semi").groupBy(*keys).agg(*(F.count_if(c).alias(name) for name, c in steps.items())))


def payments_by_class(web_sales: DataFrame, item: DataFrame) -> DataFrame:
    """Web payments of 2000 by category and class with subtotals, ranked."""
    by_item = web_sales.filter(day_key_between(F.col("ws_sold_date_sk"), "2000-01-01", "2000-12-31")).groupBy(
        F.col("ws_item_sk").alias("i_item_sk")).agg(F.sum("ws_net_paid").alias("paid"))
    level = F.grouping("i_category") + F.grouping("i_class")
    totals = by_item.join(item.select("i_item_sk", "i_category", "i_class"), "i_item_sk").rollup("i_category", "i_class").agg(
        F.sum("paid").cast("decimal(17,2)").alias("total_sum"), level.cast("int").alias("lochierarchy"))
    parent = F.when(F.col("lochierarchy") == 0, F.col("i_category"))
    rank = F.rank().over(Window.partitionBy("lochierarchy", parent).orderBy(F.desc("total_sum")))
    return totals.select("total_sum", "i_category", "i_class", "lochierarchy", rank.alias("rank_within_parent"))


def morning_to_evening(web_sales: DataFrame) -> DataFrame:
    """Web lines sold from 8 to 10 in the morning for each sold from 19 to 21."""
    second = F.col("ws_sold_time_sk")
    morning, evening = (F.count_if(second.between(h * 3600, (h + 2) * 3600 - 1)).cast("double") for h in (8, 19))
    return web_sales.agg(F.try_divide(morning, evening).alias("am_pm_ratio"))


def excess_discounts(web_sales: DataFrame) -> DataFrame:
    """Web discounts above 1.3 times their item's mean, added up. Lines are
    counted by item and amount first, so a popular item is no hot window."""
    lines = web_sales.filter(day_key_between(F.col("ws_sold_date_sk"), "2000-01-27", "2000-04-26") & F.col("ws_ext_discount_amt").isNotNull())
    amounts = lines.groupBy("ws_item_sk", F.col("ws_ext_discount_amt").alias("amount")).agg(F.count(F.lit(1)).alias("n"))
    means = amounts.groupBy("ws_item_sk").agg(F.sum(F.col("amount") * F.col("n")).alias("total"), F.sum("n").alias("lines"))
    above = amounts.join(means, "ws_item_sk").filter(F.col("amount") * F.col("lines") * 10 > F.col("total") * 13)
    return above.agg(F.sum(F.col("amount") * F.col("n")).cast("decimal(17,2)").alias("excess_discount_amount"))


def late_orders(customers: DataFrame, first: date = date(1993, 7, 1), end: date = date(1993, 10, 1)) -> DataFrame:
    """Orders of a quarter with a line received after its commit date."""
    orders = customers.select(F.explode("orders").alias("o")).select("o.*")
    late = F.exists("lines", lambda line: F.coalesce(line["l_commitdate"] < line["l_receiptdate"], F.lit(False)))
    return orders.filter((F.col("o_orderdate") >= first) & (F.col("o_orderdate") < end) & late).groupBy("o_orderpriority").agg(
        F.count(F.lit(1)).alias("order_count"))


def late_lines_by_mode(customers: DataFrame) -> DataFrame:
    """Late mail and ship lines received in 1994, by urgency of their order."""
    lines = customers.select(F.explode("orders").alias("o")).select("o.o_orderpriority", F.explode("o.lines").alias("l")).select("o_orderpriority", "l.*")
    urgent = F.col("o_orderpriority").isin("1-URGENT", "2-HIGH")
    return lines.filter(F.col("l_shipmode").isin("MAIL", "SHIP") & F.col("l_receiptdate").between(date(1994, 1, 1), date(1994, 12, 31))
                        & (F.col("l_shipdate") < F.col("l_commitdate")) & (F.col("l_commitdate") < F.col("l_receiptdate"))).groupBy("l_shipmode").agg(
        F.count_if(urgent).alias("high_line_count"), F.count_if(~urgent).alias("low_line_count"))


def run_maker_sales(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales_of_related_items(channel_lines(t, "1998-05-01", "1998-05-31"), t.item, "i_manufact_id", F.col("i_category") == "Books")


def run_color_sales(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales_of_related_items(channel_lines(t, "2001-02-01", "2001-02-28"), t.item, "i_item_id", F.col("i_color").isin("slate", "coral", "jade"))


def run_music_sales(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales_of_related_items(channel_lines(t, "1998-09-01", "1998-09-30"), t.item, "i_item_id", F.col("i_category") == "Music")


def run_brand_minutes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return brand_sales_by_minute(channel_lines(t, "1999-11-01", "1999-11-30"), t.item)


def run_large_tickets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tickets_by_size(t.store_sales, t.store, t.date_dim, F.col("d_dom").between(1, 3) | F.col("d_dom").between(25, 28), 15, 20)


def run_small_tickets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tickets_by_size(t.store_sales, t.store, t.date_dim, F.col("d_dom").between(1, 2), 1, 5)


def run_monday_tickets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return monday_tickets(t.store_sales, t.store, t.date_dim)


def run_products_of_makers(spark: SparkSession, root: str) -> DataFrame:
    return products_of_makers(Tables(spark, root).item)


def run_shipping_delays(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return shipping_delays(t.web_sales, t.date_dim)


def run_payments_by_class(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return payments_by_class(t.web_sales, t.item)


def run_morning_to_evening(spark: SparkSession, root: str) -> DataFrame:
    return morning_to_evening(Tables(spark, root).web_sales)


def run_excess_discounts(spark: SparkSession, root: str) -> DataFrame:
    return excess_discounts(Tables(spark, root).web_sales)


def run_late_orders(spark: SparkSession, root: str) -> DataFrame:
    return late_orders(Tables(spark, root).wholesale_customer)


def run_late_lines(spark: SparkSession, root: str) -> DataFrame:
    return late_lines_by_mode(Tables(spark, root).wholesale_customer)
