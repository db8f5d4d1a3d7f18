"""Totals by week, month, item and warehouse over the sales channels, and what came back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import day_key_between, julian_day
from quarry.plans.buyers import BUYERS
from quarry.plans.channels import CHANNELS
from quarry.sources.delimited import web_returns
from quarry.sources.tables import Tables

WEEKDAYS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def weekdays_a_year_later(t: Tables) -> DataFrame:
    """Web and catalog sales of each weekday of a week in 2001 over those of the
    same weekday 53 weeks later."""
    days = reduce(DataFrame.unionAll, (t[CHANNELS[p]].groupBy(F.col(f"{p}_sold_date_sk").alias("d_date_sk")).agg(
        F.sum(f"{p}_ext_sales_price").alias("price")) for p in ("ws", "cs")))
    price = {name: F.sum(F.when(F.col("d_dow") == dow, F.col("price"))).alias(name) for dow, name in enumerate(WEEKDAYS)}
    weeks = days.join(t.date_dim.select("d_date_sk", "d_week_seq", "d_dow"), "d_date_sk").groupBy("d_week_seq").agg(*price.values())

    def in_year(year: int) -> DataFrame:
        return weeks.join(t.date_dim.filter(F.col("d_year") == year), "d_week_seq", "left_semi")
    later = in_year(2002).select((F.col("d_week_seq") - 53).alias("d_week_seq"), *(F.col(name).alias(f"later_{name}") for name in WEEKDAYS))
    return in_year(2001).join(later, "d_week_seq").select(F.col("d_week_seq").alias("d_week_seq1"), *(
        F.round(F.try_divide(F.col(name), F.col(f"later_{name}")), 2).cast("decimal(20,2)").alias(f"{name}_ratio") for name in WEEKDAYS))


def item_means_by_state(store_sales: DataFrame, item: DataFrame, store: DataFrame) -> DataFrame:
    """Mean quantity and prices of the store lines of 2002 by item and state, with
    subtotals. Lines are summed by item and store before names and subtotals."""
    columns = ("ss_quantity", "ss_list_price", "ss_coupon_amt", "ss_sales_price")
    sums = (store_sales.filter(day_key_between(F.col("ss_sold_date_sk"), "2002-01-01", "2002-12-31"))
            .groupBy(F.col("ss_item_sk").alias("i_item_sk"), F.col("ss_store_sk").alias("s_store_sk"))
            .agg(*(f(c).alias(f"{kind}_{c}") for c in columns for kind, f in (("sum", F.sum), ("n", F.count)))))
    means = [F.try_divide(F.sum(f"sum_{c}").cast("double"), F.sum(f"n_{c}")).alias(f"agg{k}") for k, c in enumerate(columns, 1)]
    return (sums.join(item.select("i_item_sk", "i_item_id"), "i_item_sk").join(store.select("s_store_sk", "s_state"), "s_store_sk")
            .rollup("i_item_id", "s_state").agg(F.grouping("s_state").cast("int").alias("g_state"), *means))


def sales_around_a_day(catalog_sales: DataFrame, item: DataFrame) -> DataFrame:
    """Catalog sales less refunds in the month before and after 2000-03-11."""
    net = F.col("cs_sales_price") - F.coalesce("cr_refunded_cash", F.lit(0))
    before = F.col("cs_sold_date_sk") < julian_day("2000-03-11")
    total = lambda when: F.coalesce(F.sum(F.when(when, net)), F.lit(0))
    by_item = (catalog_sales.filter(day_key_between(F.col("cs_sold_date_sk"), "2000-02-10", "2000-04-10"))
               .groupBy("cs_warehouse_sk", F.col("cs_item_sk").alias("i_item_sk")).agg(total(before).alias("before"), total(~before).alias("after")))
    return by_item.join(item.select("i_item_sk", "i_item_id"), "i_item_sk").groupBy("cs_warehouse_sk", "i_item_id").agg(
        *(F.sum(name).cast("decimal(18,2)").alias(f"sales_{name}") for name in ("before", "after")))


def by_item_and_channel(parts: dict[str, DataFrame], item: DataFrame) -> DataFrame:
    """A column per channel with the total of each item id; ``parts`` have
    (i_item_sk, value). NULL if the channel has no value."""
    rows = reduce(DataFrame.unionAll, (lines.groupBy("i_item_sk").agg(F.sum("value").alias("value")).select(
        "i_item_sk", F.lit(name).alias("channel"), "value") for name, lines in parts.items()))
    return rows.join(item.select("i_item_sk", "i_item_id"), "i_item_sk").groupBy("i_item_id").agg(
        *(F.sum(F.when(F.col("channel") == name, F.col("value"))).alias(name) for name in parts))


def _shares(names: list[str], whole: Column) -> list[Column]:
    """Each part of the whole, divided by three, in percent."""
    return [(F.col(name).cast("double") / whole / 3 * 100).alias(f"{name[:2]}_dev") for name in names]


def evenly_sold_items(t: Tables) -> DataFrame:
    """Items whose smallest channel sold at least half as much as the largest in
    the first quarter of 2000."""
    names = [f"{p}_item_rev" for p in CHANNELS]
    revenue = by_item_and_channel({f"{p}_item_rev": t[CHANNELS[p]].filter(day_key_between(F.col(f"{p}_sold_date_sk"), "2000-01-01", "2000-03-31")).select(
        F.col(f"{p}_item_sk").alias("i_item_sk"), F.col(f"{p}_ext_sales_price").alias("value")) for p in CHANNELS}, t.item)
    whole = reduce(Column.__add__, map(F.col, names))
    return revenue.dropna().filter((2 * F.least(*names) >= F.greatest(*names)) & (whole != 0)).select(
        "i_item_id", *(F.col(name).cast("decimal(17,2)").alias(name) for name in names), *_shares(names, whole.cast("double")),
        (whole.cast("double") / 3).alias("average"))


def returned_everywhere(t: Tables) -> DataFrame:
    """Items that came back through all channels in 2000, with the quantities."""
    returns = {"sr_item_qty": (t.store_returns, "sr_returned_date_sk", "sr_item_sk", "sr_return_quantity"),
               "cr_item_qty": (t.catalog_sales, "cr_returned_date_sk", "cs_item_sk", "cr_return_quantity"),
               "wr_item_qty": (web_returns(t.web_return_lines), "wr_returned_date_sk", "wr_item_sk", "wr_return_quantity")}
    quantities = by_item_and_channel({name: table.filter(day_key_between(F.col(day), "2000-01-01", "2000-12-31")).select(
        F.col(key).alias("i_item_sk"), F.col(value).cast("bigint").alias("value")) for name, (table, day, key, value) in returns.items()}, t.item)
    whole = reduce(Column.__add__, map(F.col, returns)).cast("double")
    return quantities.dropna().select("i_item_id", *returns, *_shares(list(returns), whole), (whole / 3).alias("average"))


def warehouse_months(t: Tables) -> DataFrame:
    """Web and catalog sales and payments of 2001 by warehouse and month."""
    price = {"ws": "ws_ext_sales_price", "cs": "cs_sales_price"}
    days = reduce(DataFrame.unionAll, (t[CHANNELS[p]].filter(
        day_key_between(F.col(f"{p}_sold_date_sk"), "2001-01-01", "2001-12-31") & F.col(f"{p}_warehouse_sk").isNotNull()).groupBy(
        F.col(f"{p}_warehouse_sk").alias("w_warehouse_sk"), F.col(f"{p}_sold_date_sk").alias("d_date_sk")).agg(
        F.sum(F.col(price[p]) * F.col(f"{p}_quantity")).alias("sales"), F.sum(F.col(f"{p}_net_paid") * F.col(f"{p}_quantity")).alias("net"))
        for p in price))
    return days.join(t.date_dim.select("d_date_sk", "d_moy"), "d_date_sk").groupBy("w_warehouse_sk").agg(*(
        F.coalesce(F.sum(F.when(F.col("d_moy") == month, F.col(kind))), F.lit(0)).cast("decimal(38,2)").alias(f"{name}_{kind}")
        for kind in ("sales", "net") for month, name in enumerate(MONTHS, 1)))


def unreturned_purchases(t: Tables) -> DataFrame:
    """What customers bought in 2000 and kept: an item's store sums beside those
    of catalog and web, where the customer bought it there as well."""
    web = web_returns(t.web_return_lines)
    returned = {"ss": t.store_returns.select(F.col("sr_item_sk").alias("ss_item_sk"), F.col("sr_ticket_number").alias("ss_ticket_number")),
                "ws": web.select(F.col("wr_item_sk").alias("ws_item_sk"), F.col("wr_order_number").alias("ws_order_number"))}
    measures = ("quantity", "wholesale_cost", "sales_price")

    def kept(p: str) -> DataFrame:
        lines = t[CHANNELS[p]].filter(day_key_between(F.col(f"{p}_sold_date_sk"), "2000-01-01", "2000-12-31") & F.col(BUYERS[p]).isNotNull())
        lines = lines.filter("cr_returned_date_sk is null") if p == "cs" else lines.join(returned[p], returned[p].columns, "left_anti")
        return lines.groupBy(F.col(f"{p}_item_sk").alias("ss_item_sk"), F.col(BUYERS[p]).alias("ss_customer_sk")).agg(
            *(F.sum(f"{p}_{name}").alias(name) for name in measures))
    names = ("qty", "wholesale_cost", "sales_price")
    store = kept("ss").toDF("ss_item_sk", "ss_customer_sk", *(f"store_{name}" for name in names))
    other = kept("cs").unionAll(kept("ws")).groupBy("ss_item_sk", "ss_customer_sk").agg(
        *(F.coalesce(F.sum(measure), F.lit(0)).alias(f"other_{name}") for measure, name in zip(measures, names, strict=True))).filter("other_qty > 0")
    ratio = F.round(F.col("store_qty").cast("decimal(20,0)") / F.col("other_qty"), 2).cast("decimal(20,2)")
    return store.join(other, ["ss_item_sk", "ss_customer_sk"]).select(
        "ss_item_sk", "ss_customer_sk", ratio.alias("ratio"), "store_qty", *(F.col(f"store_{n}").cast("decimal(17,2)").alias(f"store_{n}") for n in names[1:]),
        "other_qty", *(F.col(f"other_{n}").cast("decimal(18,2)").alias(f"other_{n}") for n in names[1:]))


def run_weekdays_a_year_later(spark: SparkSession, root: str) -> DataFrame:
    return weekdays_a_year_later(Tables(spark, root))


def run_item_means_by_state(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return item_means_by_state(t.store_sales, t.item, t.store)


def run_sales_around_a_day(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales_around_a_day(t.catalog_sales, t.item)


def run_evenly_sold_items(spark: SparkSession, root: str) -> DataFrame:
    return evenly_sold_items(Tables(spark, root))


def run_returned_everywhere(spark: SparkSession, root: str) -> DataFrame:
    return returned_everywhere(Tables(spark, root))


def run_warehouse_months(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_months(Tables(spark, root))


def run_unreturned_purchases(spark: SparkSession, root: str) -> DataFrame:
    return unreturned_purchases(Tables(spark, root))
