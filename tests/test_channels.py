"""Channel reports against plain Python over the odd tables and small rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.plans import channels
from quarry.sources.tables import Tables


def test_related_items_add_up_all_channels(spark):
    items = spark.createDataFrame([(1, "a", "red"), (2, "a", None), (3, "b", "blue"), (4, None, "red")], "i_item_sk long, i_item_id string, i_color string")
    lines = spark.createDataFrame([(1, Decimal(5)), (2, Decimal(7)), (2, None), (3, Decimal(9)), (4, Decimal(1))], "i_item_sk long, price decimal(7,2)")
    found = channels.sales_of_related_items(lines, items, "i_item_id", F.col("i_color") == "red").collect()
    assert [tuple(r) for r in found] == [("a", 12)]


def test_excess_discounts_and_times(spark, odd):
    web = Tables(spark, odd).web_sales
    rows = web.select("ws_item_sk", "ws_sold_date_sk", "ws_ext_discount_amt", "ws_sold_time_sk").collect()
    first, last = (d.toordinal() + 1721424 + 1 for d in (date(2000, 1, 27), date(2000, 4, 26)))
    by_item = defaultdict(list)
    for r in rows:
        if r.ws_sold_date_sk is not None and first <= r.ws_sold_date_sk <= last and r.ws_ext_discount_amt is not None:
            by_item[r.ws_item_sk].append(r.ws_ext_discount_amt)
    by_item.pop(None, None)
    expected = sum(x for v in by_item.values() for x in v if x * len(v) * 10 > sum(v) * 13)
    assert channels.excess_discounts(web).first()[0] == expected
    hours = Counter(r.ws_sold_time_sk // 3600 for r in rows if r.ws_sold_time_sk is not None)
    assert channels.morning_to_evening(web).first()[0] == (hours[8] + hours[9]) / (hours[19] + hours[20])


def test_ticket_sizes(spark, odd):
    t = Tables(spark, odd)
    days = {r.d_date_sk for r in t.date_dim.collect() if 1999 <= r.d_year <= 2001 and r.d_dom <= 2}
    stores = {r.s_store_sk for r in t.store.collect()}
    counts = Counter((r.ss_customer_sk, r.ss_ticket_number) for r in t.store_sales.collect()
                     if r.ss_sold_date_sk in days and r.ss_store_sk in stores and r.ss_customer_sk is not None)
    expected = {(*key, n) for key, n in counts.items() if n <= 5}
    assert expected and {tuple(r) for r in channels.run_small_tickets(spark, odd).collect()} == expected


def test_late_orders_count_once(spark, odd):
    expected, modes = Counter(), Counter()
    for customer in Tables(spark, odd).wholesale_customer.collect():
        for order in customer.orders or []:
            late = [x for x in order.lines or [] if x.l_commitdate and x.l_receiptdate and x.l_commitdate < x.l_receiptdate]
            if late and order.o_orderdate and date(1993, 7, 1) <= order.o_orderdate < date(1993, 10, 1):
                expected[order.o_orderpriority] += 1
            for x in late:
                if x.l_receiptdate.year == 1994 and x.l_shipdate and x.l_shipdate < x.l_commitdate and x.l_shipmode in ("MAIL", "SHIP") and order.o_orderpriority:
                    modes[x.l_shipmode, order.o_orderpriority[0] in "12"] += 1
    assert expected and {r[0]: r[1] for r in channels.run_late_orders(spark, odd).collect()} == expected
    assert {r[0]: (r[1], r[2]) for r in channels.run_late_lines(spark, odd).collect()} == {m: (modes[m, True], modes[m, False]) for m, _ in modes}
