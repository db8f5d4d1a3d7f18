"""Retail and order reports against plain Python loops over tables with missing
values, repeated rows and repeated keys."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from math import fsum

import pytest

from quarry.plans import channels, retail
from quarry.sources.delimited import web_returns
from quarry.sources.tables import Tables
from tests.dense import day_key, found, rows_of, total


class Rows:
    """Tables of a folder as plain objects, read once."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self._read = spark, folder, {}

    def __getattr__(self, name):
        if name not in self._read:
            self._read[name] = web_returns(Tables(self.spark, self.folder).web_return_lines).collect() if name == "web_returns" \
                else rows_of(self.spark, self.folder, name)
        return self._read[name]

    def by(self, table, key):
        """Rows of a table by a column; NULL keys match nothing."""
        found = defaultdict(list)
        for row in getattr(self, table):
            if getattr(row, key) is not None:
                found[getattr(row, key)].append(row)
        return found

    def in_months(self, table, day_column, first, last):
        """(row, day) of each line sold in a range of month numbers."""
        days = self.by("date_dim", "d_date_sk")
        return [(row, day) for row in getattr(self, table) for day in days.get(getattr(row, day_column), ()) if first <= day.d_month_seq <= last]


@pytest.fixture(scope="module")
def rows(spark, odd):
    return Rows(spark, odd)


def nulls_first(*values):
    return tuple((value is not None, value if value is not None else 0) for value in values)


def discounted(line):
    return None if None in (line.l_extendedprice, line.l_discount) else line.l_extendedprice * (1 - line.l_discount)


def test_means_of_quantity_bands(spark, rows):
    expected = []
    for low in range(1, 100, 20):  # no band has enough rows here for the mean discount
        paid = [s.ss_net_paid for s in rows.store_sales if s.ss_quantity is not None and low <= s.ss_quantity < low + 20 and s.ss_net_paid is not None]
        expected.append(pytest.approx(float(sum(paid) / len(paid)), abs=1e-6))
    assert [tuple(map(float, row)) for row in found(retail.run_q9(spark, rows.folder))] == [tuple(expected)]


def test_buyers_of_two_channels(spark, rows):
    store, web = ([(getattr(s, f"{p}_customer_sk"), getattr(s, f"{p[:2]}_item_sk"), day.d_date) for s, day in rows.in_months(table, f"{p[:2]}_sold_date_sk", 1200, 1211)]
                  for table, p in (("store_sales", "ss"), ("web_sales", "ws_bill")))
    days = [{(customer, day) for customer, _, day in lines} for lines in (store, web)]
    assert found(retail.run_q38(spark, rows.folder)) == [(len(days[0] & days[1]),)]
    assert found(retail.run_q87(spark, rows.folder)) == [(len(days[0] - days[1]),)]
    a, b = ({(customer, item) for customer, item, _ in lines if None not in (customer, item)} for lines in (store, web))
    assert a and b and found(retail.run_q97(spark, rows.folder)) == [(len(a - b), len(b - a), len(a & b))]


def test_items_that_hardly_sell_at_a_store(spark, rows):
    prices, stores, items = defaultdict(list), rows.by("store", "s_store_sk"), rows.by("item", "i_item_sk")
    for s, _ in rows.in_months("store_sales", "ss_sold_date_sk", 1176, 1187):
        if None not in (s.ss_store_sk, s.ss_item_sk):
            prices[s.ss_store_sk, s.ss_item_sk].append(s.ss_sales_price)
    revenue, by_store = {key: total(values) for key, values in prices.items()}, defaultdict(list)
    for (store, _), value in revenue.items():
        by_store[store].extend([value] if value is not None else [])
    expected = [(store, item, s.s_store_name, i.i_item_desc, value, i.i_current_price, i.i_wholesale_cost, i.i_brand)
                for (store, item), value in revenue.items() if value is not None and 10 * value * len(by_store[store]) <= sum(by_store[store])
                for s in stores.get(store, ()) for i in items.get(item, ())]
    expected.sort(key=lambda r: nulls_first(r[2], r[3], r[0], r[1]))
    assert expected and found(retail.run_q65(spark, rows.folder)) == expected[:100]


def test_best_sales_of_a_rollup(spark, rows):
    stores, items, groups = rows.by("store", "s_store_sk"), rows.by("item", "i_item_sk"), defaultdict(Decimal)
    for s, day in rows.in_months("store_sales", "ss_sold_date_sk", 1200, 1211):
        for store in stores.get(s.ss_store_sk, ()):
            for i in items.get(s.ss_item_sk, ()):
                key = (i.i_category, i.i_class, i.i_brand, i.i_product_name, day.d_year, day.d_qoy, day.d_moy, store.s_store_id)
                for level in range(9):
                    groups[level, key[:level] + (None,) * (8 - level)] += (s.ss_sales_price or 0) * (s.ss_quantity or 0)
    categories = defaultdict(list)
    for (_, key), value in groups.items():
        categories[key[0]].append((value, key))
    expected = []
    for members in categories.values():
        members.sort(key=lambda m: -m[0])
        rank, before = 0, None
        for place, (value, key) in enumerate(members, 1):
            rank, before = (rank if value == before else place), value
            if rank <= 100:
                expected.append((*key, value, rank))
    expected.sort(key=lambda r: nulls_first(*r))
    assert len(expected) > 100 and found(retail.run_q67(spark, rows.folder)) == expected[:100]


def test_days_when_the_web_leads(spark, rows):
    running = {}
    for table, p in (("web_sales", "ws"), ("store_sales", "ss")):
        daily = defaultdict(list)
        for s, day in rows.in_months(table, f"{p}_sold_date_sk", 1200, 1211):
            if getattr(s, f"{p}_item_sk") is not None:
                daily[getattr(s, f"{p}_item_sk"), day.d_date].append(getattr(s, f"{p}_sales_price"))
        sums = defaultdict(list)
        for item, day in sorted(daily):
            sums[item].append(total(daily[item, day]))
            running[p, item, day] = total(sums[item])
    expected, best = [], defaultdict(list)
    for item, day in sorted({key[1:] for key in running}):
        values = [running.get((p, item, day)) for p in ("ws", "ss")]
        for p, value in zip(("ws", "ss"), values, strict=True):
            best[p, item].extend([value] if value is not None else [])
        tops = [max(best[p, item], default=None) for p in ("ws", "ss")]
        if None not in tops and tops[0] > tops[1]:
            expected.append((item, day, *values, *tops))
    assert expected and found(retail.run_q51(spark, rows.folder)) == expected[:100]


def test_sales_without_a_key(spark, rows):
    items, days, groups = rows.by("item", "i_item_sk"), rows.by("date_dim", "d_date_sk"), defaultdict(list)
    for table, p, missing in (("store_sales", "ss", "ss_store_sk"), ("web_sales", "ws", "ws_ship_customer_sk")):
        for s in getattr(rows, table):
            if getattr(s, missing) is None:
                for day in days.get(getattr(s, f"{p}_sold_date_sk"), ()):
                    for i in items.get(getattr(s, f"{p}_item_sk"), ()):
                        groups[table[:-6], None, day.d_year, day.d_qoy, i.i_category].append(getattr(s, f"{p}_ext_sales_price"))
    expected = sorted(((*key, len(v), total(v)) for key, v in groups.items()), key=lambda r: nulls_first(*r[:5]))
    assert expected and found(retail.run_q76(spark, rows.folder)) == expected[:100]


def test_sales_net_of_one_kind_of_return(spark, rows):
    returns, sums = defaultdict(list), defaultdict(list)
    for r in rows.store_returns:
        if r.sr_reason_sk == 28:
            returns[r.sr_item_sk, r.sr_ticket_number].append(r.sr_return_quantity)
    for s in rows.store_sales:
        if None not in (s.ss_item_sk, s.ss_ticket_number):
            for back in returns.get((s.ss_item_sk, s.ss_ticket_number), ()):
                sums[s.ss_customer_sk].append(None if None in (s.ss_quantity, s.ss_sales_price) else (s.ss_quantity - (back or 0)) * s.ss_sales_price)
    expected = sorted(((customer, total(v)) for customer, v in sums.items()), key=lambda r: nulls_first(r[1], r[0]))
    assert expected and found(retail.run_q93(spark, rows.folder)) == expected[:100]


@pytest.mark.parametrize("report, came_back", [(retail.run_q94, False), (retail.run_q95, True)])
def test_orders_from_several_warehouses(spark, rows, report, came_back):
    warehouses, returned = defaultdict(set), {r.wr_order_number for r in rows.web_returns}
    for s in rows.web_sales:
        warehouses[s.ws_order_number].add(s.ws_warehouse_sk)
    # A line without a warehouse differs from none, but still belongs to an order of several.
    lines = [s for s in rows.web_sales if s.ws_ship_date_sk and day_key(date(1999, 2, 1)) <= s.ws_ship_date_sk <= day_key(date(1999, 4, 2))
             and s.ws_order_number is not None and len(warehouses[s.ws_order_number] - {None}) > 1 and (s.ws_order_number in returned) == came_back
             and (came_back or s.ws_warehouse_sk is not None)]
    expected = (len({s.ws_order_number for s in lines}), total(s.ws_ext_ship_cost for s in lines), total(s.ws_net_profit for s in lines))
    assert lines and found(report(spark, rows.folder)) == [expected]


def test_evening_sales(spark, rows):
    stores = rows.by("store", "s_store_sk")
    count = sum(s.s_store_name == "ese" for line in rows.store_sales if line.ss_sold_time_sk is not None and 73800 <= line.ss_sold_time_sk <= 75599
                for s in stores.get(line.ss_store_sk, ()))
    assert count and found(retail.run_q96(spark, rows.folder)) == [(count,)]


def test_weekdays_of_stores(spark, rows):
    stores, days, groups = rows.by("store", "s_store_sk"), rows.by("date_dim", "d_date_sk"), defaultdict(lambda: defaultdict(list))
    for line in rows.store_sales:
        for day in days.get(line.ss_sold_date_sk, ()):
            for s in stores.get(line.ss_store_sk, ()):
                if day.d_year == 2000 and s.s_gmt_offset == -5:
                    groups[s.s_store_name, s.s_store_id][day.d_day_name].append(line.ss_sales_price)
    names = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")
    expected = sorted(((*key, *(total(v[name]) for name in names)) for key, v in groups.items()), key=lambda r: nulls_first(*r[:2]))
    assert expected and found(retail.run_q43(spark, rows.folder)) == expected[:100]


def order_lines(rows):
    """Every line with its order and customer."""
    customers, orders = rows.by("customer", "c_custkey"), rows.by("orders", "o_orderkey")
    return [(line, o, c) for line in rows.lineitem for o in orders.get(line.l_orderkey, ()) for c in customers.get(o.o_custkey, ())]


def summed(groups):
    """Float sums of the groups that have a value."""
    return {key: fsum(known) for key, values in groups.items() if (known := [v for v in values if v is not None])}


def test_customers_who_return_more_than_most(spark, rows):
    days, groups, by_store = rows.by("date_dim", "d_date_sk"), defaultdict(list), defaultdict(list)
    for r in rows.store_returns:
        for day in days.get(r.sr_returned_date_sk, ()):
            if day.d_year == 2000 and r.sr_store_sk is not None:
                groups[r.sr_customer_sk, r.sr_store_sk].append(r.sr_return_amt)
    sums = {key: total(values) for key, values in groups.items()}
    for (_, store), value in sums.items():
        by_store[store].extend([value] if value is not None else [])
    chosen = {s.s_store_sk for s in rows.store if s.s_state == "TN"}
    expected = sorted((*key, value) for key, value in sums.items() if key[1] in chosen and None not in (key[0], value)
                      and 10 * value * len(by_store[key[1]]) > 12 * sum(by_store[key[1]]))
    assert expected and found(retail.run_q1(spark, rows.folder)) == expected[:100]


@pytest.mark.parametrize("report, table, limit", [(retail.run_q12, "web_sales", 100), (retail.run_q98, "store_sales", None)])
def test_items_share_of_their_class(spark, rows, report, table, limit):
    days, items, groups, p = rows.by("date_dim", "d_date_sk"), rows.by("item", "i_item_sk"), defaultdict(list), {"web_sales": "ws", "store_sales": "ss"}[table]
    for s in getattr(rows, table):
        for day in days.get(getattr(s, f"{p}_sold_date_sk"), ()):
            for i in items.get(getattr(s, f"{p}_item_sk"), ()):
                if date(1999, 2, 22) <= day.d_date <= date(1999, 3, 24) and i.i_category in ("Sports", "Books", "Home"):
                    groups[i.i_item_id, i.i_item_desc, i.i_category, i.i_class, i.i_current_price].append(getattr(s, f"{p}_ext_sales_price"))
    revenue, classes = {key: total(values) for key, values in groups.items()}, defaultdict(Decimal)
    for key, value in revenue.items():
        classes[key[3]] += value or 0
    share = lambda key, value: None if value is None or not classes[key[3]] else float(value * 100 / classes[key[3]])
    expected = sorted(((*key, value, share(key, value)) for key, value in revenue.items()), key=lambda r: nulls_first(r[2], r[3], r[0], r[1], r[6]))
    got = sorted(found(report(spark, rows.folder)), key=lambda r: nulls_first(r[2], r[3], r[0], r[1], r[6]))
    assert expected and [r[:6] for r in got] == [r[:6] for r in expected[:limit]] and [r[6] for r in got] == pytest.approx([r[6] for r in expected[:limit]])


def test_days_until_a_return(spark, rows):
    names = ("s_store_name", "s_company_id", "s_street_number", "s_street_name", "s_street_type", "s_suite_number", "s_city", "s_county", "s_state", "s_zip")
    days, stores, sales, groups = rows.by("date_dim", "d_date_sk"), rows.by("store", "s_store_sk"), defaultdict(list), defaultdict(lambda: [0] * 5)
    for s in rows.store_sales:
        sales[s.ss_ticket_number, s.ss_item_sk, s.ss_customer_sk].append(s)
    for r in rows.store_returns:
        key = r.sr_ticket_number, r.sr_item_sk, r.sr_customer_sk
        if None not in key and any((d.d_year, d.d_moy) == (2001, 8) for d in days.get(r.sr_returned_date_sk, ())):
            for s in sales.get(key, ()):
                for store in stores.get(s.ss_store_sk, ()) if s.ss_sold_date_sk in days else ():
                    delay = r.sr_returned_date_sk - s.ss_sold_date_sk
                    groups[tuple(getattr(store, name) for name in names)][sum(delay > limit for limit in (30, 60, 90, 120))] += 1
    expected = sorted(((*key, *counts) for key, counts in groups.items()), key=lambda r: nulls_first(*r[:10]))
    assert expected and found(retail.run_q50(spark, rows.folder)) == expected[:100]


def test_sales_by_half_hour(spark, rows):
    stores = rows.by("store", "s_store_sk")
    times = [line.ss_sold_time_sk for line in rows.store_sales for s in stores.get(line.ss_store_sk, ()) if s.s_store_name == "ese" and line.ss_sold_time_sk is not None]
    counts = tuple(sum(start <= time < start + 1800 for time in times) for start in range(30600, 45000, 1800))
    assert any(counts) and found(retail.run_q88(spark, rows.folder)) == [counts]


def ranked(groups, value_of, largest_first):
    """(value, names, level, rank among siblings) of every group, subgroup and the total."""
    values = {key: value_of(lines) for key, lines in groups.items()}
    for (level, names), value in values.items():
        siblings = [v for (other, others), v in values.items() if other == level and (level or others[0] == names[0])]
        before = sum(v is not None and (value is None or v > value) for v in siblings) if largest_first else \
            sum(value is not None and (v is None or v < value) for v in siblings)
        yield value, *names, level, before + 1


def rolled_up(lines):
    groups = defaultdict(list)
    for names, value in lines:
        for level, key in enumerate((names, (names[0], None), (None, None))):
            groups[level, key].append(value)
    return groups


def test_web_payments_by_category_and_class(spark, rows):
    items = rows.by("item", "i_item_sk")
    lines = [((i.i_category, i.i_class), s.ws_net_paid) for s, _ in rows.in_months("web_sales", "ws_sold_date_sk", 1200, 1211) for i in items.get(s.ws_item_sk, ())]
    got, expected = found(channels.run_payments_by_class(spark, rows.folder)), list(ranked(rolled_up(lines), total, True))
    assert len(got) == len(expected) > 10 and set(got) == set(expected)


def test_profit_by_state_and_county(spark, rows):
    stores = rows.by("store", "s_store_sk")
    lines = [((store.s_state, store.s_county), s.ss_net_profit) for s, _ in rows.in_months("store_sales", "ss_sold_date_sk", 1200, 1211)
             for store in stores.get(s.ss_store_sk, ())]
    got, expected = found(retail.run_q70(spark, rows.folder)), list(ranked(rolled_up(lines), total, True))
    assert len(got) == len(expected) < 100 and set(got) == set(expected)


def test_shipping_delays(spark, rows):
    groups = defaultdict(lambda: [0] * 5)
    for s, _ in rows.in_months("web_sales", "ws_ship_date_sk", 1200, 1211):
        key = s.ws_warehouse_sk, s.ws_ship_mode_sk, s.ws_web_site_sk
        if None not in key:
            counts = groups[key]
            if s.ws_sold_date_sk is not None:
                counts[sum(s.ws_ship_date_sk - s.ws_sold_date_sk > limit for limit in (30, 60, 90, 120))] += 1
    got = found(channels.run_shipping_delays(spark, rows.folder))
    assert len(got) == len(groups) > 10 and {row[:3]: list(row[3:]) for row in got} == groups


def test_monday_tickets(spark, rows):
    days, stores, groups = rows.by("date_dim", "d_date_sk"), rows.by("store", "s_store_sk"), defaultdict(list)
    for s in rows.store_sales:
        for day in days.get(s.ss_sold_date_sk, ()) if s.ss_customer_sk is not None else ():
            for store in stores.get(s.ss_store_sk, ()):
                if 1999 <= day.d_year <= 2001 and day.d_date.weekday() == 0 and 200 <= (store.s_number_employees or 0) <= 295:
                    groups[s.ss_customer_sk, store.s_city, s.ss_addr_sk, s.ss_ticket_number].append((s.ss_coupon_amt, s.ss_net_profit))
    expected = Counter((a, b and b[:30], c, d, *map(total, zip(*values))) for (a, b, c, d), values in groups.items())
    assert expected and Counter(found(channels.run_monday_tickets(spark, rows.folder))) == expected


def test_margins_by_category_and_class(spark, rows):
    days, stores, items, lines = rows.by("date_dim", "d_date_sk"), rows.by("store", "s_store_sk"), rows.by("item", "i_item_sk"), []
    for s in rows.store_sales:
        for day in days.get(s.ss_sold_date_sk, ()):
            if day.d_year == 2001:
                lines += [((i.i_category, i.i_class), (s.ss_net_profit, s.ss_ext_sales_price)) for store in stores.get(s.ss_store_sk, ())
                          if store.s_state == "TN" for i in items.get(s.ss_item_sk, ())]

    def margin(pairs):
        profit, price = map(total, zip(*pairs))
        return None if profit is None or not price else float(profit) / float(price)
    order = lambda r: (-r[3], *nulls_first(r[1] if r[3] == 0 else None, r[4], r[1], r[2]))
    expected = sorted(ranked(rolled_up(lines), margin, False), key=order)[:100]
    got = found(retail.run_q36(spark, rows.folder))
    assert len(expected) > 10 and [r[1:] for r in got] == [r[1:] for r in expected] and [r[0] for r in got] == pytest.approx([r[0] for r in expected])


def test_months_far_from_the_mean(spark, rows):
    days, stores, items, months = rows.by("date_dim", "d_date_sk"), rows.by("store", "s_store_sk"), rows.by("item", "i_item_sk"), defaultdict(list)
    for s in rows.store_sales:
        for day in days.get(s.ss_sold_date_sk, ()):
            if (1998, 12) <= (day.d_year, day.d_moy) <= (2000, 1):
                for store in stores.get(s.ss_store_sk, ()):
                    for i in items.get(s.ss_item_sk, ()):
                        months[(i.i_category, i.i_brand, store.s_store_name, store.s_company_name), day.d_year, day.d_moy].append(s.ss_sales_price)
    groups = defaultdict(list)
    for (names, year, month), values in months.items():
        groups[names].append((year, month, total(values)))
    expected = set()
    for names, series in groups.items():
        series.sort(key=lambda m: m[:2])
        known = [value for year, _, value in series if year == 1999 and value is not None]
        for (_, _, before), (year, month, value), (_, _, after) in zip(series, series[1:], series[2:]):
            if year == 1999 and value is not None and sum(known) > 0 and 10 * abs(value * len(known) - sum(known)) > sum(known):
                expected.add((value - sum(known) / len(known), *names, year, month, value, before, after))
    expected = [row[1:] for row in sorted(expected, key=lambda r: (round(r[0], 6), *nulls_first(r[3], r[1], r[2], r[4], r[5], r[6])))]
    got = [(*row[:6], *row[7:]) for row in found(retail.run_q47(spark, rows.folder))]
    assert expected and len(got) == min(len(expected), 100) and set(got) == set(expected[:100])


def test_brand_sales_by_minute(spark, rows):
    items, groups = rows.by("item", "i_item_sk"), defaultdict(list)
    for table, p in (("store_sales", "ss"), ("catalog_sales", "cs"), ("web_sales", "ws")):
        for s in getattr(rows, table):
            day, time = getattr(s, f"{p}_sold_date_sk"), getattr(s, f"{p}_sold_time_sk")
            if None not in (day, time) and day_key(date(1999, 11, 1)) <= day <= day_key(date(1999, 11, 30)) and time // 3600 in (6, 7, 8, 17, 18, 19):
                for i in items.get(getattr(s, f"{p}_item_sk"), ()):
                    groups[i.i_brand_id, i.i_brand, time // 3600, time // 60 % 60].append(getattr(s, f"{p}_ext_sales_price"))
    got = found(channels.run_brand_minutes(spark, rows.folder))
    assert len(got) == len(groups) > 10 and set(got) == {(*key, total(values)) for key, values in groups.items()}


def test_profit_of_two_channels(spark, rows):
    first, last = day_key(date(2000, 8, 23)), day_key(date(2000, 9, 6))
    stores, sites, lines = rows.by("store", "s_store_sk"), defaultdict(set), defaultdict(list)
    within = lambda key: key is not None and first <= key <= last
    for s in rows.web_sales:
        sites[s.ws_item_sk, s.ws_order_number].add(s.ws_web_site_sk)

    def add(channel, outlet, sales, returns, profit, loss):
        for key in {(channel, outlet), (channel, None, "all"), (None, None, "all")}:
            lines[key].append((sales, returns, profit, loss))
    for s in rows.store_sales:
        for store in stores.get(s.ss_store_sk, ()) if within(s.ss_sold_date_sk) else ():
            add("store channel", store.s_store_id, s.ss_ext_sales_price, 0, s.ss_net_profit, 0)
    for r in rows.store_returns:
        for store in stores.get(r.sr_store_sk, ()) if within(r.sr_returned_date_sk) else ():
            add("store channel", store.s_store_id, 0, r.sr_return_amt, 0, r.sr_net_loss)
    name = lambda site: None if site is None else f"web_site{site}"
    for s in rows.web_sales:
        if within(s.ws_sold_date_sk):
            add("web channel", name(s.ws_web_site_sk), s.ws_ext_sales_price, 0, s.ws_net_profit, 0)
    for r in rows.web_returns:
        for site in sites.get((r.wr_item_sk, r.wr_order_number), {None}) if within(r.wr_returned_date_sk) else ():
            add("web channel", name(site), 0, r.wr_return_amt, 0, r.wr_net_loss)
    expected = Counter()
    for key, values in lines.items():
        sales, returns, profit, loss = map(total, zip(*values))
        expected[*key[:2], sales, returns, profit - loss] += 1
    assert 10 < expected.total() <= 100 and Counter(found(retail.run_q5(spark, rows.folder))) == expected


def test_best_and_worst_items_of_a_store(spark, rows):
    lines, items, profits = [s for s in rows.store_sales if s.ss_store_sk == 4], rows.by("item", "i_item_sk"), defaultdict(list)
    mean = lambda values: sum(known) / len(known) if (known := [v for v in values if v is not None]) else None
    base = mean(s.ss_net_profit for s in lines if s.ss_addr_sk is None)
    for s in lines:
        profits[s.ss_item_sk].append(s.ss_net_profit)
    means = {item: value for item, values in profits.items() if item is not None and (value := mean(values)) is not None and value > Decimal("0.9") * base}
    rank = {item: (1 + sum(v < value for v in means.values()), 1 + sum(v > value for v in means.values())) for item, value in means.items()}
    expected = Counter((rank[a][0], x.i_product_name, y.i_product_name) for a in rank if rank[a][0] < 11 for b in rank if rank[b][1] == rank[a][0]
                       for x in items.get(a, ()) for y in items.get(b, ()))
    assert expected and Counter(found(retail.run_q44(spark, rows.folder))) == expected
