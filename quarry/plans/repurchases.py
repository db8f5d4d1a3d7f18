"""Items that customers bought in a store, took back, and bought by catalog.

Every combination of a store line, its return and a catalog line of the same
customer and item counts. The combinations are never built: see
:mod:`quarry.operators.line_totals`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import day_key_between
from quarry.operators.line_totals import LineTotals, describe, moments
from quarry.sources.tables import Tables

Days = tuple[str, str]
Sums = dict[str, Column]


def repurchase_totals(store_sales: DataFrame, store_returns: DataFrame, catalog_sales: DataFrame, item: DataFrame, store: DataFrame,
                      sold: Days, returned: Days, bought_again: Days, sale_sums: Sums, return_sums: Sums, catalog_sums: Sums,
                      store_columns: list[str]) -> LineTotals:
    """Sums over all combinations by item id, description and ``store_columns``.
    The three periods include their last day."""
    sales = LineTotals.of(
        store_sales.filter(day_key_between(F.col("ss_sold_date_sk"), *sold) & F.col("ss_customer_sk").isNotNull() & F.col("ss_store_sk").isNotNull()),
        {"customer": "ss_customer_sk", "i_item_sk": "ss_item_sk", "ticket": "ss_ticket_number", "s_store_sk": "ss_store_sk"}, sale_sums)
    returns = LineTotals.of(
        store_returns.filter(day_key_between(F.col("sr_returned_date_sk"), *returned) & F.col("sr_customer_sk").isNotNull()),
        {"customer": "sr_customer_sk", "i_item_sk": "sr_item_sk", "ticket": "sr_ticket_number"}, return_sums)
    again = LineTotals.of(
        catalog_sales.filter(day_key_between(F.col("cs_sold_date_sk"), *bought_again) & F.col("cs_bill_customer_sk").isNotNull()),
        {"customer": "cs_bill_customer_sk", "i_item_sk": "cs_item_sk"}, catalog_sums)
    matched = sales.matched_with(returns).by("customer", "i_item_sk", "s_store_sk").matched_with(again).by("i_item_sk", "s_store_sk")
    named = matched.table.join(item.select("i_item_sk", "i_item_id", "i_item_desc"), "i_item_sk").join(
        store.select("s_store_sk", *store_columns), "s_store_sk")
    return LineTotals(named, matched.keys, matched.sums).by("i_item_id", "i_item_desc", *store_columns)


def quantity_statistics(t: Tables) -> DataFrame:
    """Spread of the sold, returned and re-bought quantities by item and state."""
    totals = repurchase_totals(
        t.store_sales, t.store_returns, t.catalog_sales, t.item, t.store,
        ("2001-01-01", "2001-03-31"), ("2001-01-01", "2001-09-30"), ("2001-01-01", "2001-09-30"),
        moments("store", "ss_quantity"), moments("return", "sr_return_quantity"), moments("catalog", "cs_quantity"), ["s_state"])
    return totals.table.select(*totals.keys, *describe("store"), *describe("return"), *describe("catalog"))


def profits(t: Tables) -> DataFrame:
    """Profit of the sales, loss of the returns and profit of the new purchases."""
    totals = repurchase_totals(
        t.store_sales, t.store_returns, t.catalog_sales, t.item, t.store,
        ("2001-04-01", "2001-04-30"), ("2001-04-01", "2001-10-31"), ("2001-04-01", "2001-10-31"),
        {"store_sales_profit": F.col("ss_net_profit")}, {"store_returns_loss": F.col("sr_net_loss")},
        {"catalog_sales_profit": F.col("cs_net_profit")}, ["s_store_id", "s_store_name"])
    return totals.table.select(*totals.keys, *(F.col(name).cast("decimal(17,2)").alias(name) for name in totals.sums))


def quantities(t: Tables) -> DataFrame:
    """Sold, returned and re-bought quantities by item and store."""
    totals = repurchase_totals(
        t.store_sales, t.store_returns, t.catalog_sales, t.item, t.store,
        ("1999-09-01", "1999-09-30"), ("1999-09-01", "1999-12-31"), ("1999-01-01", "2001-12-31"),
        {"store_sales_quantity": F.col("ss_quantity")}, {"store_returns_quantity": F.col("sr_return_quantity")},
        {"catalog_sales_quantity": F.col("cs_quantity")}, ["s_store_id", "s_store_name"])
    return totals.table.select(*totals.keys, *(F.col(name).cast("bigint").alias(name) for name in totals.sums))


def run_quantity_statistics(spark: SparkSession, root: str) -> DataFrame:
    return quantity_statistics(Tables(spark, root))


def run_profits(spark: SparkSession, root: str) -> DataFrame:
    return profits(Tables(spark, root))


def run_quantities(spark: SparkSession, root: str) -> DataFrame:
    return quantities(Tables(spark, root))
