"""Reports over several fact tables against plain Python on tables with few,
very frequent keys."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from decimal import Decimal
from statistics import mean, stdev

import pytest

from quarry.plans import buyers, channel_totals, product_groups, repurchases, stock
from quarry.sources.delimited import web_returns
from quarry.sources.tables import Tables
from tests.dense import day_key, found, rows_of, total, write_dense_tables


@pytest.fixture(scope="module")
def dense(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("dense"))
    write_dense_tables(spark, folder)
    return folder


def between(key, first, last):
    return key is not None and day_key(date.fromisoformat(first)) <= key <= day_key(date.fromisoformat(last))


def repurchases_by_brute_force(spark, dense, sold, returned, again):
    """Every combination of a store line, its return and a catalog line."""
    sales, returns, catalog, items, stores = (rows_of(spark, dense, name) for name in ("store_sales", "store_returns", "catalog_sales", "item", "store"))
    items, stores = {i.i_item_sk: i for i in items}, {s.s_store_sk: s for s in stores}
    for s in sales:
        if between(s.ss_sold_date_sk, *sold) and s.ss_customer_sk and s.ss_item_sk in items and s.ss_store_sk in stores:
            for r in returns:
                if (r.sr_customer_sk, r.sr_item_sk, r.sr_ticket_number) == (s.ss_customer_sk, s.ss_item_sk, s.ss_ticket_number) and between(r.sr_returned_date_sk, *returned):
                    for c in catalog:
                        if (c.cs_bill_customer_sk, c.cs_item_sk) == (s.ss_customer_sk, s.ss_item_sk) and between(c.cs_sold_date_sk, *again):
                            yield items[s.ss_item_sk], stores[s.ss_store_sk], s, r, c


def test_repurchased_quantities_are_described(spark, dense):
    groups = defaultdict(list)
    for i, s, *lines in repurchases_by_brute_force(spark, dense, ("2001-01-01", "2001-03-31"), *[("2001-01-01", "2001-09-30")] * 2):
        groups[i.i_item_id, i.i_item_desc, s.s_state].append((lines[0].ss_quantity, lines[1].sr_return_quantity, lines[2].cs_quantity))
    got = {row[:3]: row[3:] for row in found(repurchases.run_quantity_statistics(spark, dense))}
    assert max(map(len, groups.values())) > 50 and got.keys() == groups.keys()
    for key, values in groups.items():
        for place, column in enumerate(zip(*values)):
            known = [v for v in column if v is not None]
            average = mean(known) if known else None
            deviation = stdev(known) if len(known) > 1 else None
            expected = (len(known), average, deviation, deviation / average if deviation is not None and average else None)
            assert got[key][4 * place:4 * place + 4] == pytest.approx(expected)


@pytest.mark.parametrize("report, periods, columns", [
    (repurchases.run_profits, [("2001-04-01", "2001-04-30")] + [("2001-04-01", "2001-10-31")] * 2, ("ss_net_profit", "sr_net_loss", "cs_net_profit")),
    (repurchases.run_quantities, [("1999-09-01", "1999-09-30"), ("1999-09-01", "1999-12-31"), ("1999-01-01", "2001-12-31")],
     ("ss_quantity", "sr_return_quantity", "cs_quantity"))])
def test_repurchases_are_summed(spark, dense, report, periods, columns):
    groups = defaultdict(list)
    for i, s, *lines in repurchases_by_brute_force(spark, dense, *periods):
        groups[i.i_item_id, i.i_item_desc, s.s_store_id, s.s_store_name].append([getattr(line, c) for line, c in zip(lines, columns)])
    expected = {(*key, *map(total, zip(*values))) for key, values in groups.items()}
    got = found(report(spark, dense))
    assert expected and len(got) == len(expected) and set(got) == expected


def test_a_busy_customer_adds_one_row_per_item(spark):
    """The lines of a customer are added up before the tables meet."""
    from quarry.operators.line_totals import LineTotals
    from pyspark.sql import functions as F
    left = LineTotals.of(spark.range(200_000).selectExpr("1 as c", "id % 3 as i", "id as v"), {"c": "c", "i": "i"}, {"left_sum": F.col("v")})
    right = LineTotals.of(spark.range(100_000).selectExpr("1 as c", "1 as v"), {"c": "c"}, {"right_sum": F.col("v")})
    matched = left.matched_with(right)
    assert matched.table.count() == 3
    assert found(matched.by("c").table) == [(1, 200_000 * 100_000, 100_000 * sum(range(200_000)), 200_000 * 100_000)]


def test_lines_beyond_stock(spark, dense):
    items = {i.i_item_sk: i.i_item_desc for i in rows_of(spark, dense, "item")}
    expected = defaultdict(lambda: [0, 0, 0])
    counts = rows_of(spark, dense, "inventory")
    for c in rows_of(spark, dense, "catalog_sales"):
        if between(c.cs_sold_date_sk, "1999-01-01", "1999-12-31") and c.cs_ship_date_sk and c.cs_ship_date_sk - c.cs_sold_date_sk > 5 and c.cs_quantity is not None:
            for v in counts:
                if v.inv_item_sk == c.cs_item_sk and v.inv_date_sk and (v.inv_date_sk + 1) // 7 == (c.cs_sold_date_sk + 1) // 7 \
                        and v.inv_quantity_on_hand is not None and v.inv_quantity_on_hand < c.cs_quantity and c.cs_item_sk in items:
                    row = expected[items[c.cs_item_sk], v.inv_warehouse_sk, (c.cs_sold_date_sk + 1) // 7]
                    row[c.cs_promo_sk is not None] += 1
                    row[2] += 1
    got = found(stock.run_late_lines_beyond_stock(spark, dense))
    assert sum(row[2] for row in expected.values()) > 200
    assert len(got) == len(expected) and {row[:3]: list(row[3:]) for row in got} == expected


@pytest.mark.parametrize("report, least", [(stock.run_fluctuating_stock, 1), (stock.run_strongly_fluctuating_stock, 1.5)])
def test_fluctuating_stock(spark, sf01, report, least):
    held, items = defaultdict(list), {i.i_item_sk for i in rows_of(spark, sf01, "item")}
    for v in rows_of(spark, sf01, "inventory"):
        for month, days in enumerate((("2001-01-01", "2001-01-31"), ("2001-02-01", "2001-02-28"))):
            if v.inv_quantity_on_hand is not None and between(v.inv_date_sk, *days) and v.inv_item_sk in items:
                held[v.inv_warehouse_sk, v.inv_item_sk, month].append(v.inv_quantity_on_hand)
    cov = {key: (mean(v), stdev(v) / mean(v)) for key, v in held.items() if len(v) > 1 and mean(v)}
    expected = {key[:2]: (*cov[key], *cov[*key[:2], 1]) for key in cov if key[2] == 0 and cov[key][1] > least and cov.get((*key[:2], 1), (0, 0))[1] > 1}
    got = {row[:2]: row[2:] for row in found(report(spark, sf01))}
    assert expected and got.keys() == expected.keys() and all(got[key] == pytest.approx(expected[key]) for key in expected)


@pytest.mark.parametrize("report, fact, column, prices, days", [
    (stock.run_stocked_catalog_items, "catalog_sales", "cs_item_sk", (68, 98), ("2000-02-01", "2000-04-01")),
    (stock.run_stocked_store_items, "store_sales", "ss_item_sk", (62, 92), ("2000-05-25", "2000-07-24"))])
def test_stocked_items(spark, odd, report, fact, column, prices, days):
    held = {v.inv_item_sk for v in rows_of(spark, odd, "inventory") if between(v.inv_date_sk, *days) and 100 <= (v.inv_quantity_on_hand or 0) <= 500}
    held &= {getattr(line, column) for line in rows_of(spark, odd, fact)}
    expected = {(i.i_item_id, i.i_item_desc, i.i_current_price) for i in rows_of(spark, odd, "item")
                if i.i_item_sk in held and i.i_current_price is not None and prices[0] <= i.i_current_price <= prices[1]}
    got = found(report(spark, odd))
    assert expected and len(got) == len(expected) and set(got) == expected


def lines_by_channel(spark, dense):
    for prefix, name, customer in (("ss", "store_sales", "customer_sk"), ("cs", "catalog_sales", "bill_customer_sk"), ("ws", "web_sales", "bill_customer_sk")):
        for row in rows_of(spark, dense, name):
            row.cs_returned = getattr(row, "cr_returned_date_sk", None)
            yield prefix, getattr(row, f"{prefix}_{customer}"), lambda column, row=row, prefix=prefix: getattr(row, f"{prefix}_{column}")


@pytest.mark.parametrize("report, leader, others, value", [
    (buyers.run_catalog_growth, "cs", "ss ws", lambda g: (g("ext_list_price") - g("ext_wholesale_cost") - g("ext_discount_amt") + g("ext_sales_price")) / 2),
    (buyers.run_web_growth_at_list_price, "ws", "ss", lambda g: g("ext_list_price") - g("ext_discount_amt")),
    (buyers.run_web_growth_of_payments, "ws", "ss", lambda g: g("net_paid"))])
@pytest.mark.parametrize("seed", range(3))
def test_growth_leaders(spark, tmp_path, report, leader, others, value, seed):
    write_dense_tables(spark, str(tmp_path), 10 + seed)
    totals = defaultdict(Decimal)
    for prefix, customer, get in lines_by_channel(spark, str(tmp_path)):
        for year in (2001, 2002):
            if customer and between(get("sold_date_sk"), f"{year}-01-01", f"{year}-12-31"):
                try:
                    totals[customer, prefix, year] += value(get)
                except TypeError:
                    totals[customer, prefix, year] += 0
    expected = set()
    for customer in {key[0] for key in totals}:
        growth = {p: totals[customer, p, 2002] / totals[customer, p, 2001] for p in (leader, *others.split())
                  if (customer, p, 2002) in totals and totals.get((customer, p, 2001), 0) > 0}
        if len(growth) == 1 + len(others.split()) and all(growth[leader] > growth[p] for p in others.split()):
            expected.add((customer,))
    assert set(found(report(spark, str(tmp_path)))) == expected


@pytest.mark.parametrize("pruned", [True, False])
def test_purchases_of_best_customers(spark, sf01, pruned):
    months, spent, bought = defaultdict(int), defaultdict(list), defaultdict(list)
    calendar = {d.d_date_sk: d.d_month_seq for d in rows_of(spark, sf01, "date_dim") if 2000 <= d.d_year <= 2003}
    for prefix, customer, get in lines_by_channel(spark, sf01):
        if prefix == "ss":
            months[get("item_sk"), calendar.get(get("sold_date_sk"))] += 1
            if customer and get("quantity") is not None and get("sales_price") is not None:
                spent[customer].append(get("quantity") * get("sales_price"))
        elif customer and between(get("sold_date_sk"), "2000-01-01", "2000-12-31"):
            bought[customer].append((get("item_sk"), get("quantity"), get("list_price")))
    frequent = {item for (item, month), n in months.items() if month is not None and n > 4}
    totals = {customer: sum(values) for customer, values in spent.items()}
    best = {customer for customer, value in totals.items() if value * len(totals) > 3 * sum(totals.values())}
    expected = {(c, total(q * price for _, q, price in lines if q is not None and price is not None)) for c in best
                if (lines := [line for line in bought[c] if line[0] in frequent])}
    assert expected and set(found(buyers.purchases_of_best_customers(Tables(spark, sf01), pruned))) == expected
    assert found(buyers.run_total_of_best_customers(spark, sf01)) == [(sum(value or 0 for _, value in expected),)]


def test_prefilter_keeps_every_match(spark):
    from quarry.operators.prefilter import prefilter
    rows = spark.range(20_000).selectExpr("nullif(id, 7) as id", "'x' as word")
    keys = spark.createDataFrame([(n,) for n in (*range(0, 3000, 3), None)], "key long")
    kept = [row.id for row in prefilter(rows, "id", keys, "key", 2**16).collect()]
    assert set(range(0, 3000, 3)) <= set(kept) and len(kept) == len(set(kept)) < 2000
    assert prefilter(rows, "id", keys.limit(0), "key").collect() == []


def test_customers_by_revenue(spark, sf01):
    spent, winter = defaultdict(list), set()
    for prefix, customer, get in lines_by_channel(spark, sf01):
        if customer and prefix == "ss" and between(get("sold_date_sk"), "1999-01-01", "1999-03-31"):
            spent[customer].append(get("ext_sales_price"))
        elif customer and prefix != "ss" and between(get("sold_date_sk"), "1998-12-01", "1998-12-31"):
            winter.add(customer)
    expected = defaultdict(int)
    for customer in winter & spent.keys():
        revenue = total(spent[customer])
        expected[None if revenue is None else int(revenue / 50)] += 1
    assert expected and set(found(buyers.run_customers_by_revenue(spark, sf01))) == {(s, n, None if s is None else s * 50) for s, n in expected.items()}


def product_lines(spark, folder):
    """(channel, group, day, value) of the lines of 1999 to 2001, their mean value, and the common groups."""
    items = {i.i_item_sk: (i.i_brand_id, i.i_class_id, i.i_category_id) for i in rows_of(spark, folder, "item")}
    lines = [({"ss": "store", "cs": "catalog", "ws": "web"}[prefix], items.get(get("item_sk")), get("sold_date_sk"),
              None if None in (get("quantity"), get("list_price")) else get("quantity") * get("list_price"))
             for prefix, _, get in lines_by_channel(spark, folder) if between(get("sold_date_sk"), "1999-01-01", "2001-12-31")]
    channels = defaultdict(set)
    for channel, group, *_ in lines:
        if group and None not in group:
            channels[group].add(channel)
    values = [line[3] for line in lines if line[3] is not None]
    return lines, sum(values) / len(values), {group for group, seen in channels.items() if len(seen) == 3}


@pytest.mark.parametrize("tables", ["dense", "odd"])
def test_november_sales_of_common_groups(spark, request, tables):
    folder = request.getfixturevalue(tables)
    lines, bar, common = product_lines(spark, folder)
    entries = defaultdict(list)
    for channel, group, day, value in lines:
        if group in common and between(day, "2001-11-01", "2001-11-30"):
            entries[channel, *group].append(value)
    rolled = defaultdict(lambda: [0, 0])
    for key, values in entries.items():
        if (total(values) or 0) > bar:
            for depth in range(5):
                row = rolled[key[:depth] + (None,) * (4 - depth)]
                row[0] += total(values)
                row[1] += len(values)
    got = found(product_groups.run_november_sales(spark, folder))
    assert len(rolled) > 10 and len(got) == len(rolled) and {row[:4]: list(row[4:]) for row in got} == rolled


@pytest.mark.parametrize("tables", ["dense", "odd"])
def test_december_weeks_of_common_groups(spark, request, tables):
    folder = request.getfixturevalue(tables)
    lines, bar, common = product_lines(spark, folder)
    weeks = defaultdict(list)
    for channel, group, day, value in lines:
        for year, days in ((2000, ("2000-12-10", "2000-12-16")), (1999, ("1999-12-05", "1999-12-11"))):
            if channel == "store" and group in common and between(day, *days):
                weeks[group, year].append(value)
    expected = {(*group, total(weeks[group, 2000]), len(weeks[group, 2000]), total(weeks[group, 1999]), len(weeks[group, 1999])) for group in common
                if all((total(weeks[group, year]) or 0) > bar for year in (1999, 2000))}
    assert expected and set(found(product_groups.run_december_weeks(spark, folder))) == expected


def by_item_id(spark, dense, parts):
    """(item id: totals of each part); ``parts`` are lists of (item, value)."""
    names, sums = {i.i_item_sk: i.i_item_id for i in rows_of(spark, dense, "item")}, defaultdict(lambda: [[] for _ in parts])
    for place, lines in enumerate(parts):
        for item, value in lines:
            if item in names:
                sums[names[item]][place].append(value)
    return {item: totals for item, values in sums.items() if None not in (totals := [total(v) for v in values])}


def test_evenly_sold_items(spark, sf01):
    parts = defaultdict(list)
    for prefix, _, get in lines_by_channel(spark, sf01):
        if between(get("sold_date_sk"), "2000-01-01", "2000-03-31"):
            parts[prefix].append((get("item_sk"), get("ext_sales_price")))
    expected = {item: v for item, v in by_item_id(spark, sf01, [parts[p] for p in ("ss", "cs", "ws")]).items() if 2 * min(v) >= max(v) and sum(v)}
    got = {row[0]: row[1:] for row in found(channel_totals.run_evenly_sold_items(spark, sf01))}
    assert expected and got.keys() == expected.keys()
    for item, v in expected.items():
        assert list(got[item][:3]) == v and got[item][3:] == pytest.approx([*(float(x / sum(v) / 3 * 100) for x in v), float(sum(v) / 3)])


def web_return_rows(spark, dense):
    """(day, item, order, quantity) of the web returns."""
    return found(web_returns(Tables(spark, dense).web_return_lines).select(
        "wr_returned_date_sk", "wr_item_sk", "wr_order_number", "wr_return_quantity"))


def test_returned_everywhere(spark, dense):
    inside = lambda day: between(day, "2000-01-01", "2000-12-31")
    expected = by_item_id(spark, dense, [
        [(r.sr_item_sk, r.sr_return_quantity) for r in rows_of(spark, dense, "store_returns") if inside(r.sr_returned_date_sk)],
        [(c.cs_item_sk, c.cr_return_quantity) for c in rows_of(spark, dense, "catalog_sales") if inside(c.cr_returned_date_sk)],
        [(item, quantity) for day, item, _, quantity in web_return_rows(spark, dense) if inside(day)]])
    got = {row[0]: row[1:] for row in found(channel_totals.run_returned_everywhere(spark, dense))}
    assert expected and {item: list(row[:3]) for item, row in got.items()} == expected
    assert all(sum(row[3:6]) == pytest.approx(100 / 3) and row[6] == pytest.approx(sum(row[:3]) / 3) for row in got.values())


def test_warehouse_months(spark, dense):
    months = defaultdict(Decimal)
    for prefix, _, get in lines_by_channel(spark, dense):
        if prefix != "ss" and between(get("sold_date_sk"), "2001-01-01", "2001-12-31") and get("warehouse_sk"):
            month = max(m for m in range(1, 13) if day_key(date(2001, m, 1)) <= get("sold_date_sk"))
            for kind, price in enumerate(("ext_sales_price" if prefix == "ws" else "sales_price", "net_paid")):
                months[get("warehouse_sk"), 12 * kind + month] += 0 if None in (get(price), get("quantity")) else get(price) * get("quantity")
    got = {(row[0], place): value for row in found(channel_totals.run_warehouse_months(spark, dense)) for place, value in enumerate(row) if place}
    assert len(got) == 24 * len({key[0] for key in months}) and {key: value for key, value in got.items() if value} == {k: v for k, v in months.items() if v}


def test_sales_around_a_day(spark, dense):
    names, sums = {i.i_item_sk: i.i_item_id for i in rows_of(spark, dense, "item")}, defaultdict(lambda: [0, 0])
    for c in rows_of(spark, dense, "catalog_sales"):
        if between(c.cs_sold_date_sk, "2000-02-10", "2000-04-10") and c.cs_item_sk in names:
            sums[c.cs_warehouse_sk, names[c.cs_item_sk]][c.cs_sold_date_sk >= day_key(date(2000, 3, 11))] += (
                0 if c.cs_sales_price is None else c.cs_sales_price - (c.cr_refunded_cash or 0))
    assert sums and {row[:2]: list(row[2:]) for row in found(channel_totals.run_sales_around_a_day(spark, dense))} == sums


def test_item_means_by_state(spark, dense):
    names, states = ({getattr(r, f"{p}_sk"): getattr(r, v) for r in rows_of(spark, dense, name)}
                     for name, p, v in (("item", "i_item", "i_item_id"), ("store", "s_store", "s_state")))
    groups = defaultdict(list)
    for s in rows_of(spark, dense, "store_sales"):
        if between(s.ss_sold_date_sk, "2002-01-01", "2002-12-31") and s.ss_item_sk in names and s.ss_store_sk in states:
            item, state = names[s.ss_item_sk], states[s.ss_store_sk]
            for key in ((item, state, 0), (item, None, 1), (None, None, 1)):
                groups[key].append((s.ss_quantity, s.ss_list_price, s.ss_coupon_amt, s.ss_sales_price))
    got = {row[:3]: row[3:] for row in found(channel_totals.run_item_means_by_state(spark, dense))}
    assert len(groups) > 5 and got.keys() == groups.keys()
    for key, rows in groups.items():
        means = [float(mean(known)) if (known := [v for v in column if v is not None]) else None for column in zip(*rows)]
        assert list(got[key]) == pytest.approx(means)


@pytest.mark.parametrize("tables", ["dense", "sf01"])
def test_weekdays_a_year_later(spark, request, tables):
    folder = request.getfixturevalue(tables)
    calendar, years, weeks = {}, defaultdict(set), defaultdict(list)
    for d in rows_of(spark, folder, "date_dim"):
        calendar[d.d_date_sk] = d.d_week_seq, d.d_dow
        years[d.d_year].add(d.d_week_seq)
    for prefix, _, get in lines_by_channel(spark, folder):
        if prefix != "ss" and get("sold_date_sk") in calendar:
            weeks[calendar[get("sold_date_sk")]].append(get("ext_sales_price"))
    sold, expected = {week for week, _ in weeks}, {}
    for week in years[2001] & sold & {w - 53 for w in years[2002] & sold}:
        pairs = [(total(weeks.get((week, dow), [])), total(weeks.get((week + 53, dow), []))) for dow in range(7)]
        expected[week] = [None if a is None or not b else pytest.approx(float(a / b), abs=0.00501) for a, b in pairs]
    got = {row[0]: [None if v is None else float(v) for v in row[1:]] for row in found(channel_totals.run_weekdays_a_year_later(spark, folder))}
    assert got == expected and (expected or tables == "dense")


def test_unreturned_purchases(spark, sf01):
    returned = {("ss", r.sr_item_sk, r.sr_ticket_number) for r in rows_of(spark, sf01, "store_returns")}
    returned |= {("ws", item, order) for _, item, order, _ in web_return_rows(spark, sf01)}
    kept = defaultdict(lambda: [[], [], []])
    for prefix, customer, get in lines_by_channel(spark, sf01):
        back = get("item_sk"), get("ticket_number" if prefix == "ss" else "order_number")
        if customer and between(get("sold_date_sk"), "2000-01-01", "2000-12-31") and (prefix, *back) not in returned \
                and not (prefix == "cs" and get("returned")):
            for values, column in zip(kept[prefix == "ss", back[0], customer], ("quantity", "wholesale_cost", "sales_price")):
                values.append(get(column))
    expected = {}
    for (store, item, customer), values in kept.items():
        other = [total(v) or 0 for v in kept.get((False, item, customer), [[], [], []])]
        if store and other[0] > 0:
            expected[item, customer] = [*map(total, values), *other]
    got = {row[:2]: row[2:] for row in found(channel_totals.run_unreturned_purchases(spark, sf01))}
    assert expected and {key: list(row[1:]) for key, row in got.items()} == expected
    assert all(row[0] is None if row[1] is None else float(row[0]) == pytest.approx(row[1] / row[4], abs=0.00501) for row in got.values())
