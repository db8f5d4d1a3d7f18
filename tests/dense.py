"""Small retail tables, invented for the tests, whose few keys match very often.
About one value in twelve is missing and some rows stand twice."""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import date, timedelta
from decimal import Decimal
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.dates import julian_day
from quarry.sources.tables import Tables

DAYS = [date(y, m, d) for y, m, d in (
    (1999, 9, 3), (1999, 9, 20), (1999, 12, 7), (1999, 12, 31), (2000, 3, 11), (2000, 12, 11), (2001, 1, 8), (2001, 3, 31),
    (2001, 4, 1), (2001, 4, 30), (2001, 5, 9), (2001, 11, 1), (2001, 11, 30), (2002, 1, 1), (2002, 6, 2))]
MONEY = "decimal(7,2)"


def day_key(day: date) -> int:
    return julian_day(day.isoformat())


def sales_columns(prefix: str, customer: str, order: str) -> dict[str, str]:
    """Name and type of the columns that all channels share."""
    prices = ("wholesale_cost", "list_price", "sales_price", "ext_discount_amt", "ext_sales_price", "ext_wholesale_cost", "ext_list_price",
              "net_paid", "net_profit")
    return {"sold_date_sk": "day", "item_sk": "item", customer: "key", order: "item", "quantity": "int"} | dict.fromkeys(prices, MONEY)


TABLES = {
    "store_sales": ("ss", sales_columns("ss", "customer_sk", "ticket_number") | {"store_sk": "key", "coupon_amt": MONEY}, 900),
    "catalog_sales": ("cs", sales_columns("cs", "bill_customer_sk", "order_number") | {
        "ship_date_sk": "day", "warehouse_sk": "key", "promo_sk": "key", "call_center_sk": "key"}, 700),
    "web_sales": ("ws", sales_columns("ws", "bill_customer_sk", "order_number") | {"warehouse_sk": "key", "web_site_sk": "key"}, 500),
    "store_returns": ("sr", {"returned_date_sk": "day", "item_sk": "item", "customer_sk": "key", "ticket_number": "item", "store_sk": "key",
                             "return_quantity": "int", "return_amt": MONEY, "net_loss": MONEY}, 300),
    "inventory": ("inv", {"date_sk": "day", "item_sk": "item", "warehouse_sk": "key", "quantity_on_hand": "int"}, 600),
}
RETURN_IN_LINE = {"cr_returned_date_sk": "day", "cr_return_quantity": "int", "cr_return_amount": MONEY, "cr_refunded_cash": MONEY, "cr_net_loss": MONEY}


def write_dense_tables(spark: SparkSession, folder: str, seed: int = 2, days: list[date] = DAYS) -> None:
    rng = random.Random(seed)
    amounts = random.Random(seed + 1)
    make: dict[str, Callable] = {
        "day": lambda: day_key(rng.choice(days)), "item": lambda: rng.randrange(1, 9), "key": lambda: rng.choice([1, 1, 1, 2, 3, 4]),
        "int": lambda: rng.randrange(0, 30), MONEY: lambda: Decimal(rng.randrange(-500, 30_000)) / 100}
    spark_type = {"day": "long", "item": "long", "key": "long"}
    for name, (prefix, columns, size) in TABLES.items():
        kinds = {f"{prefix}_{column}": kind for column, kind in columns.items()} | (RETURN_IN_LINE if name == "catalog_sales" else {})
        rows = [tuple(None if kind != "item" and rng.random() < 0.08 else make[kind]() for kind in kinds.values()) for _ in range(size)]
        rows += rows[:20]
        write(spark, folder, name, rows, ", ".join(f"{column} {spark_type.get(kind, kind)}" for column, kind in kinds.items()))
    lines = []
    for number in range(150):
        fields = [""] * 24
        fields[0], fields[2], fields[13], fields[14] = str(make["day"]()), str(make["item"]()), str(make["item"]()), str(make["int"]())
        fields[15], fields[23] = (amounts.choice(["", "99.50", "100.00", "120.25", "250.00"]) for _ in range(2))
        lines.append(("returns.dat", number + 1, "|".join(fields) + "|"))
    write(spark, folder, "web_return_lines", lines, "file_name string, line_no long, line string")
    items = [(i, f"id{(i + 1) // 2}", [None, "old", "new", "odd"][i % 4], i % 3 or None, i % 2, 1, 7, Decimal(10 * i), ["Books", "Music"][i % 2], f"name{i}")
             for i in range(1, 8)]
    write(spark, folder, "item", items, "i_item_sk long, i_item_id string, i_item_desc string, i_brand_id int, i_class_id int, i_category_id int, "
          f"i_manufact_id int, i_current_price {MONEY}, i_category string, i_product_name string")
    stores = [(1, "a", "north", "WA", "11111"), (2, "b", "south", None, "22222"), (3, "a", "north", "WA", None)]
    write(spark, folder, "store", stores, "s_store_sk long, s_store_id string, s_store_name string, s_state string, s_zip string")
    days = [date(1998, 12, 1) + timedelta(days=n) for n in range(1600)]
    calendar = [(day_key(d), d.year, d.month, d.year * 12 + d.month - 1 - 22800, (day_key(d) + 1) // 7, d.isoweekday() % 7) for d in days]
    write(spark, folder, "date_dim", calendar, "d_date_sk long, d_year int, d_moy int, d_month_seq int, d_week_seq int, d_dow int")


def write(spark: SparkSession, folder: str, name: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(2).write.parquet(f"{folder}/{name}")


def rows_of(spark: SparkSession, folder: str, name: str) -> list[SimpleNamespace]:
    """A table as plain objects."""
    return [SimpleNamespace(**row.asDict()) for row in Tables(spark, folder)[name].collect()]


def found(report: DataFrame) -> list[tuple]:
    return [tuple(row) for row in report.collect()]


def total(values) -> Decimal | int | None:
    """SQL's sum: NULLs are left out, and nothing gives NULL."""
    known = [v for v in values if v is not None]
    return sum(known) if known else None
