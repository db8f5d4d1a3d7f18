"""Retail reports on small tables whose answers are worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from quarry.plans import retail

JULIAN = 1721425  # Julian day number of day 1 of year 1, less one


def day_key(day: date) -> int:
    return day.toordinal() + JULIAN - 1


@pytest.fixture(scope="module")
def calendar(spark):
    days = [date(1999, 11, 2), date(2000, 1, 10), date(2000, 5, 10), date(2000, 11, 3), date(2000, 12, 1), date(2001, 11, 4)]
    return spark.createDataFrame(
        [(day_key(d), d, (d.year - 1900) * 12 + d.month - 1, d.year, d.month, (d.month + 2) // 3) for d in days],
        "d_date_sk long, d_date date, d_month_seq int, d_year int, d_moy int, d_qoy int")


@pytest.fixture(scope="module")
def items(spark):
    brand = "edu packscholar #1"
    return spark.createDataFrame(
        [(1, 10, "a", 1, "Music", "rock", 128, 28), (2, 20, "b", 1, "Music", "rock", 128, 1), (3, 30, brand, 2, "Women", "classical", 7, 9), (4, 10, "a", 3, "Men", "pants", 5, 28)],
        "i_item_sk long, i_brand_id int, i_brand string, i_category_id int, i_category string, i_class string, i_manufact_id int, i_manager_id int")


@pytest.fixture(scope="module")
def sales(spark):
    rows = [(date(1999, 11, 2), 1, 10), (date(1999, 11, 2), 4, 5), (date(2000, 11, 3), 1, 7), (date(2000, 11, 3), 2, 9), (date(2000, 11, 3), 2, None),
            (date(2000, 12, 1), 2, 99), (None, 1, 50), (date(2000, 1, 10), 3, 10), (date(2000, 5, 10), 3, 30), (date(2000, 11, 3), 3, 20)]
    money = lambda x: None if x is None else Decimal(x)
    return spark.createDataFrame([(d and day_key(d), item, 1, money(x), money(x)) for d, item, x in rows],
                                 "ss_sold_date_sk long, ss_item_sk long, ss_store_sk long, ss_ext_sales_price decimal(7,2), ss_sales_price decimal(7,2)")


def rows_of(report):
    return [tuple(r) for r in report.collect()]


def test_brands_of_one_maker(sales, items, calendar):
    assert rows_of(retail.brand_sales_for_maker(sales, items, calendar)) == [
        (1999, 10, "a", 10), (2000, 20, "b", 9), (2000, 10, "a", 7)]


def test_sales_of_one_manager(sales, items, calendar):
    assert rows_of(retail.brand_sales_for_manager(sales, items, calendar)) == [(10, "a", 15)]
    assert rows_of(retail.brand_sales_for_manager_by_year(sales, items, calendar)) == [(2000, 20, "b", 9)]
    assert rows_of(retail.category_sales_for_manager(sales, items, calendar)) == [(2000, 1, "Music", 9)]


def test_periods_far_from_their_mean(spark, sales, items, calendar):
    """Item 3 sells 10, 30 and 20 in three periods; the last equals the mean."""
    stores = spark.createDataFrame([(1,)], "s_store_sk long")
    assert rows_of(retail.manufacturer_quarter_outliers(sales, items, stores, calendar)) == [(7, 10, 20), (7, 30, 20)]
    assert rows_of(retail.manager_month_outliers(sales, items, stores, calendar)) == [(9, 10, 20), (9, 30, 20)]


def test_price_bands(spark):
    rows = [(3, 10, 5000, 57), (3, 20, 5000, 57), (3, 20, 5000, 57), (3, 30, 5000, 999), (3, None, 5000, 57), (99, 10, 0, 0), (None, 10, 0, 0)]
    lines = spark.createDataFrame([(q, *(None if x is None else Decimal(x) for x in r)) for q, *r in rows],
                                  "ss_quantity int, ss_list_price decimal(7,2), ss_coupon_amt decimal(7,2), ss_wholesale_cost decimal(7,2)")
    bands = [((0, 5), 500, 90000, 50), ((6, 10), 90, 2323, 31)]
    assert rows_of(retail.price_band_statistics(lines, bands)) == [(Decimal("16.666667"), 3, 2, None, 0, 0)]


def test_all_store_reports_cover_their_own_days(spark, sf01):
    rows = {r.report: r.row_count for r in retail.run_preset_pruned(spark, sf01).collect()}
    assert len(rows) == 15 and rows["q65"] == retail.run_q65(spark, sf01).count() > 0
