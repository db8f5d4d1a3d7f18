"""Sales of all channels beside what came back: by outlet, item and product group.

A return belongs to the sale with the same item and ticket or order. Catalog
lines carry their own return.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import day_key_between, julian_day
from quarry.operators.line_totals import LineTotals
from quarry.plans.channels import CHANNELS
from quarry.sources.delimited import web_returns
from quarry.sources.tables import Tables

ORDERS = {"ss": "ss_ticket_number", "cs": "cs_order_number", "ws": "ws_order_number"}
IDS = ("i_brand_id", "i_class_id", "i_category_id", "i_manufact_id")


def _none_is_zero(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(0))


def returned_lines(t: Tables) -> dict[str, DataFrame]:
    """Returns of store and web as (item, order, day, units, amount, loss)."""
    def named(returns: DataFrame, p: str, order: str, amount: str) -> DataFrame:
        columns = (f"{p}_item_sk", order, f"{p}_returned_date_sk", f"{p}_return_quantity", amount, f"{p}_net_loss")
        return returns.select(*columns).toDF("item", "order", "returned", "back_units", "back_amount", "loss")
    return {"ss": named(t.store_returns, "sr", "sr_ticket_number", "sr_return_amt"),
            "ws": named(web_returns(t.web_return_lines), "wr", "wr_order_number", "wr_return_amt")}


def lowest_return_ratios(t: Tables, first: str = "2001-12-01", last: str = "2001-12-31", best: int = 10) -> DataFrame:
    """Items of each channel with one of the ``best`` lowest ratios of returned to
    sold units or money, among sales with a return of more than 100. One task
    ranks the items of a channel, one row each."""
    returns = returned_lines(t)
    cents = lambda column: (F.col(column) * 100).cast("bigint")  # exact, so that equal ratios tie
    back = {"back_units": F.col("back_units").cast("bigint"), "back_amount": cents("back_amount")}

    def by_item(p: str, channel: str) -> DataFrame:
        sold = t[CHANNELS[p]].filter(day_key_between(F.col(f"{p}_sold_date_sk"), first, last) & (F.col(f"{p}_net_profit") > 1)
                                     & (F.col(f"{p}_net_paid") > 0) & (F.col(f"{p}_quantity") > 0))
        sums = {"units": F.col(f"{p}_quantity").cast("bigint"), "paid": cents(f"{p}_net_paid")}
        if p == "cs":
            own = sold.filter("cr_returned_date_sk is not null and cr_return_amount > 100").withColumns(
                {"back_units": F.col("cr_return_quantity"), "back_amount": F.col("cr_return_amount")})
            matched = LineTotals.of(own, {"item": "cs_item_sk"}, sums | back)
        else:
            matched = LineTotals.of(sold, {"item": f"{p}_item_sk", "order": ORDERS[p]}, sums).matched_with(
                LineTotals.of(returns[p].filter("back_amount > 100"), {"item": "item", "order": "order"}, back)).by("item")
        return matched.table.select(F.lit(channel).alias("channel"), "item", *(
            (_none_is_zero(part).cast("double") / F.col(whole).cast("double")).alias(name)
            for name, part, whole in (("return_ratio", "back_units", "units"), ("currency_ratio", "back_amount", "paid"))))
    items = reduce(DataFrame.unionAll, (by_item(p, name) for p, name in (("ss", "store"), ("cs", "catalog"), ("ws", "web"))))
    rank = lambda ratio: F.rank().over(Window.partitionBy("channel").orderBy(ratio))
    return items.select("channel", "item", "return_ratio", rank("return_ratio").alias("return_rank"), rank("currency_ratio").alias("currency_rank")).filter(
        (F.col("return_rank") <= best) | (F.col("currency_rank") <= best))


def shrinking_groups(t: Tables, category: str = "Books") -> DataFrame:
    """Product groups whose units, less returns, fell by over 10 % from 2001 to
    2002. Lines that agree in year, group, units and amount count once."""
    returns = returned_lines(t)

    def details(p: str) -> DataFrame:
        lines = t[CHANNELS[p]].filter(day_key_between(F.col(f"{p}_sold_date_sk"), "2001-01-01", "2002-12-31"))
        back = {"back_units": "cr_return_quantity", "back_amount": "cr_return_amount"}
        if p == "cs":
            lines = lines.withColumns({name: F.when(F.col("cr_returned_date_sk").isNotNull(), F.col(column)) for name, column in back.items()})
        lines = lines.select(
            F.col(f"{p}_item_sk").alias("item"), F.col(ORDERS[p]).alias("order"), (F.col(f"{p}_sold_date_sk") >= julian_day("2002-01-01")).alias("later"),
            F.col(f"{p}_quantity").alias("quantity"), F.col(f"{p}_ext_sales_price").alias("price"), *(back if p == "cs" else ())).join(books, "item")
        if p != "cs":
            lines = lines.join(returns[p].select("item", "order", *back), ["item", "order"], "left")
        return lines.select(*IDS, "later", (F.col("quantity") - _none_is_zero("back_units")).cast("bigint").alias("units"),
                            (F.col("price") - _none_is_zero("back_amount")).cast("decimal(12,2)").alias("amount"))
    books = t.item.filter(F.col("i_category") == category).select(F.col("i_item_sk").alias("item"), *IDS).dropna()
    total = lambda value, later: F.sum(F.when(F.col("later") == later, F.col(value)))
    years = reduce(DataFrame.unionAll, map(details, CHANNELS)).distinct().groupBy(*IDS).agg(
        total("units", False).alias("prev_yr_cnt"), total("units", True).alias("curr_yr_cnt"),
        (total("amount", True) - total("amount", False)).cast("decimal(19,2)").alias("sales_amt_diff"))
    before, after = F.col("prev_yr_cnt"), F.col("curr_yr_cnt")
    fell = F.when(before > 0, 10 * after < 9 * before).when(before < 0, 10 * after > 9 * before)
    return years.filter(fell).select(*IDS, before, after, (after - before).alias("sales_cnt_diff"), "sales_amt_diff")


def outlet_profits(t: Tables, first: str = "2000-08-23", last: str = "2000-09-22") -> DataFrame:
    """Sales, returns and profit of each store, call center and web site that sold
    something in the period, with totals by channel and overall."""
    outlets = {"ss": ("store channel", "ss_store_sk"), "cs": ("catalog channel", "cs_call_center_sk"), "ws": ("web channel", "ws_web_site_sk")}
    within = lambda column: day_key_between(F.col(column), first, last)
    web_back = returned_lines(t)["ws"].filter(within("returned"))
    sites = t.web_sales.select(F.col("ws_item_sk").alias("item"), F.col("ws_order_number").alias("order"), F.col("ws_web_site_sk").alias("outlet"))
    sites = sites.join(web_back.select("item", "order"), ["item", "order"], "left_semi").distinct()
    back = {"ss": t.store_returns.filter(within("sr_returned_date_sk")).select("sr_store_sk", "sr_return_amt", "sr_net_loss"),
            "cs": t.catalog_sales.filter(within("cr_returned_date_sk")).select("cs_call_center_sk", "cr_return_amount", "cr_net_loss"),
            "ws": web_back.join(sites, ["item", "order"]).select("outlet", "back_amount", "loss")}

    def by_outlet(p: str) -> DataFrame:
        channel, outlet = outlets[p]
        sold = t[CHANNELS[p]].filter(within(f"{p}_sold_date_sk")).groupBy(F.col(outlet).alias("id")).agg(
            F.sum(f"{p}_ext_sales_price").alias("sales"), F.sum(f"{p}_net_profit").alias("gain"))
        returned = back[p].toDF("id", "amount", "loss").groupBy("id").agg(F.sum("amount").alias("amount"), F.sum("loss").alias("loss"))
        if p == "ss":
            sold = sold.join(t.store.select(F.col("s_store_sk").alias("id")), "id", "left_semi")
        return sold.filter("id is not null").join(returned, "id", "left").select(
            F.lit(channel).alias("channel"), "id", "sales", _none_is_zero("amount").alias("returns"), (F.col("gain") - _none_is_zero("loss")).alias("profit"))
    return reduce(DataFrame.unionAll, map(by_outlet, outlets)).rollup("channel", "id").agg(
        F.sum("sales").cast("decimal(27,2)").alias("sales"), F.sum("returns").cast("decimal(27,2)").alias("returns"),
        F.sum("profit").cast("decimal(28,2)").alias("profit"))


def returned_purchases_by_year(t: Tables, refund_factor: int = 2) -> DataFrame:
    """Store purchases of 1999 and 2000 that came back, by item and store, for items
    whose returned catalog lines were worth over ``refund_factor`` times their
    refunds. Only where 2000 had no more of them than 1999."""
    worth, refunds = (_none_is_zero(F.sum(column)) for column in ("cs_ext_list_price", "cr_refunded_cash"))
    sellers = t.catalog_sales.filter("cr_returned_date_sk is not null").groupBy(F.col("cs_item_sk").alias("ss_item_sk")).agg(
        (worth > refund_factor * refunds).alias("sells")).filter("sells").select("ss_item_sk")
    lines = t.store_sales.filter(day_key_between(F.col("ss_sold_date_sk"), "1999-01-01", "2000-12-31")).join(sellers, "ss_item_sk", "left_semi").withColumn(
        "later", F.col("ss_sold_date_sk") >= julian_day("2000-01-01"))
    sums = {"wholesale": "ss_wholesale_cost", "list": "ss_list_price", "coupon": "ss_coupon_amt"}
    matched = LineTotals.of(lines, {"item_sk": "ss_item_sk", "ticket": "ss_ticket_number", "s_store_sk": "ss_store_sk", "later": "later"},
                            {name: F.col(column) for name, column in sums.items()}).matched_with(
        LineTotals.of(t.store_returns, {"item_sk": "sr_item_sk", "ticket": "sr_ticket_number"}, {})).by("item_sk", "s_store_sk", "later")
    stores = t.store.select("s_store_sk", F.col("s_store_name").alias("store_name"), F.col("s_zip").alias("store_zip")).dropna()
    columns = {"cnt": ("n_lines", "bigint")} | {name: (name, "decimal(17,2)") for name in sums}
    years = [F.sum(F.when(F.col("later") == later, F.col(column))).cast(kind).alias(f"{name}{1 + later}")
             for later in (False, True) for name, (column, kind) in columns.items()]
    compared = matched.table.join(stores, "s_store_sk").groupBy("item_sk", "store_name", "store_zip").agg(*years).filter("cnt2 <= cnt1")
    return compared.join(t.item.select(F.col("i_item_sk").alias("item_sk"), F.col("i_product_name").alias("product_name")), "item_sk").select(
        "product_name", "item_sk", "store_name", "store_zip", *(f"{name}{year}" for year in (1, 2) for name in columns))


def run_lowest_return_ratios(spark: SparkSession, root: str) -> DataFrame:
    return lowest_return_ratios(Tables(spark, root))


def run_shrinking_groups(spark: SparkSession, root: str) -> DataFrame:
    return shrinking_groups(Tables(spark, root))


def run_outlet_profits(spark: SparkSession, root: str) -> DataFrame:
    return outlet_profits(Tables(spark, root))


def run_returned_purchases_by_year(spark: SparkSession, root: str) -> DataFrame:
    return returned_purchases_by_year(Tables(spark, root))
