"""Reports on sales and their returns against plain Python on small dense tables."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from types import SimpleNamespace

import pytest

from quarry.plans import net_sales
from quarry.sources.delimited import web_returns
from quarry.sources.tables import Tables
from tests.dense import day_key, found, rows_of, total, write_dense_tables

DAYS = [date(1999, 1, 1), date(1999, 5, 5), date(1999, 12, 31), date(2000, 1, 1), date(2000, 8, 23), date(2000, 9, 22), date(2000, 9, 23),
        date(2001, 12, 1), date(2001, 12, 31), date(2002, 3, 3)]
PREFIXES = {"ss": ("store_sales", "ticket_number", "store_sk"), "cs": ("catalog_sales", "order_number", "call_center_sk"),
            "ws": ("web_sales", "order_number", "web_site_sk")}


@pytest.fixture(scope="module")
def dense(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("returns"))
    write_dense_tables(spark, folder, days=DAYS)
    return folder


def sales_of(spark, folder, prefix):
    """Lines of a channel without their prefix, with ``order`` and ``outlet``."""
    table, order, outlet = PREFIXES[prefix]
    for row in rows_of(spark, folder, table):
        line = SimpleNamespace(**{name.removeprefix(f"{prefix}_"): value for name, value in vars(row).items()})
        line.order, line.outlet = getattr(line, order), getattr(line, outlet)
        yield line


def returns_of(spark, folder, prefix):
    """Returns of a channel as (item, order, day, units, amount, loss, outlet)."""
    if prefix == "ss":
        return [(r.sr_item_sk, r.sr_ticket_number, r.sr_returned_date_sk, r.sr_return_quantity, r.sr_return_amt, r.sr_net_loss, r.sr_store_sk)
                for r in rows_of(spark, folder, "store_returns")]
    return [(r.wr_item_sk, r.wr_order_number, r.wr_returned_date_sk, r.wr_return_quantity, r.wr_return_amt, r.wr_net_loss, None)
            for r in web_returns(Tables(spark, folder).web_return_lines).collect()]


def matches(spark, folder, prefix):
    """Every pair of a sale and its return: (line, units, amount); a line without one stands alone with None."""
    by_order = defaultdict(list)
    for item, order, _, units, amount, *_ in returns_of(spark, folder, prefix) if prefix != "cs" else ():
        by_order[item, order].append((units, amount))
    for line in sales_of(spark, folder, prefix):
        own = [(line.cr_return_quantity, line.cr_return_amount)] if prefix == "cs" and line.cr_returned_date_sk is not None else []
        for back in own or by_order[line.item_sk, line.order] or [None]:
            yield line, back


def within(key, first, last):
    return key is not None and day_key(first) <= key <= day_key(last)


def test_items_with_the_lowest_return_ratios(spark, dense):
    expected = set()
    for prefix, channel in (("ss", "store"), ("cs", "catalog"), ("ws", "web")):
        sums = defaultdict(lambda: [0, 0, 0, 0])
        for line, back in matches(spark, dense, prefix):
            if within(line.sold_date_sk, date(2001, 12, 1), date(2001, 12, 31)) and (line.net_profit or 0) > 1 and (line.net_paid or 0) > 0 \
                    and (line.quantity or 0) > 0 and back and (back[1] or 0) > 100:
                for place, value in enumerate((back[0] or 0, line.quantity, back[1], line.net_paid)):
                    sums[line.item_sk][place] += value
        ratios = {item: (a / b, c / d) for item, (a, b, c, d) in sums.items()}
        assert len(ratios) > 4
        for item, pair in ratios.items():
            ranks = [1 + sum(other[k] < pair[k] for other in ratios.values()) for k in (0, 1)]
            if min(ranks) <= 3:
                expected.add((channel, item, pair[0], *ranks))
    got = found(net_sales.lowest_return_ratios(Tables(spark, dense), best=3))
    assert len(got) == len(expected) and set(got) == expected


def test_product_groups_with_falling_sales(spark, dense):
    items = {i.i_item_sk: (i.i_brand_id, i.i_class_id, i.i_category_id, i.i_manufact_id)
             for i in rows_of(spark, dense, "item") if i.i_category == "Books"}
    details = set()
    for prefix in PREFIXES:
        for line, back in matches(spark, dense, prefix):
            if within(line.sold_date_sk, date(2001, 1, 1), date(2002, 12, 31)) and None not in items.get(line.item_sk, (None,)):
                units, amount = (v or 0 for v in back or (0, 0))
                details.add((items[line.item_sk], line.sold_date_sk >= day_key(date(2002, 1, 1)), None if line.quantity is None else line.quantity - units,
                             None if line.ext_sales_price is None else line.ext_sales_price - amount))
    expected = set()
    for ids in {d[0] for d in details}:
        (units, amount), (later_units, later_amount) = ([total(d[k] for d in details if d[:2] == (ids, later)) for k in (2, 3)] for later in (False, True))
        if units and later_units is not None and later_units / units < 0.9:
            expected.add((*ids, units, later_units, later_units - units, later_amount - amount))
    assert expected and set(found(net_sales.run_shrinking_groups(spark, dense))) == expected


def test_profits_of_outlets(spark, dense):
    period, stores = (date(2000, 8, 23), date(2000, 9, 22)), {s.s_store_sk for s in rows_of(spark, dense, "store")}
    rows = []
    for prefix, channel in (("ss", "store channel"), ("cs", "catalog channel"), ("ws", "web channel")):
        lines, back = list(sales_of(spark, dense, prefix)), defaultdict(list)
        if prefix == "cs":
            returns = [(line.outlet, line.cr_returned_date_sk, line.cr_return_amount, line.cr_net_loss) for line in lines]
        else:
            sites = defaultdict(set)
            for line in lines:
                sites[line.item_sk, line.order].add(line.outlet)
            returns = [(outlet, day, amount, loss) for item, order, day, _, amount, loss, store in returns_of(spark, dense, prefix)
                       for outlet in ([store] if prefix == "ss" else sites[item, order])]
        for outlet, day, amount, loss in returns:
            if within(day, *period):
                back[outlet].append((amount or 0, loss or 0))
        for outlet in {line.outlet for line in lines if within(line.sold_date_sk, *period)} - {None}:
            if prefix != "ss" or outlet in stores:
                sold = [line for line in lines if line.outlet == outlet and within(line.sold_date_sk, *period)]
                rows.append((channel, outlet, total(s.ext_sales_price for s in sold), sum(a for a, _ in back[outlet]),
                             total(s.net_profit for s in sold) - sum(b for _, b in back[outlet])))
    sums = lambda chosen: tuple(map(sum, zip(*(row[2:] for row in chosen))))
    expected = {*rows, (None, None, *sums(rows)), *((c, None, *sums(r for r in rows if r[0] == c)) for c in {r[0] for r in rows})}
    got = found(net_sales.run_outlet_profits(spark, dense))
    assert len(rows) > 8 and len(got) == len(expected) and set(got) == expected


def test_returned_purchases_of_two_years(spark, dense):
    catalog = defaultdict(lambda: [0, 0])
    for line in sales_of(spark, dense, "cs"):
        if line.cr_returned_date_sk is not None:
            catalog[line.item_sk][0] += line.ext_list_price or 0
            catalog[line.item_sk][1] += line.cr_refunded_cash or 0
    names = {i.i_item_sk: i.i_product_name for i in rows_of(spark, dense, "item")}
    stores = {s.s_store_sk: (s.s_store_name, s.s_zip) for s in rows_of(spark, dense, "store") if s.s_store_name and s.s_zip}
    groups = defaultdict(lambda: ([], []))
    for line, back in matches(spark, dense, "ss"):
        if back and within(line.sold_date_sk, date(1999, 1, 1), date(2000, 12, 31)) and line.outlet in stores and line.item_sk in names \
                and catalog[line.item_sk][0] > catalog[line.item_sk][1]:
            groups[line.item_sk, *stores[line.outlet]][line.sold_date_sk >= day_key(date(2000, 1, 1))].append(
                (line.wholesale_cost, line.list_price, line.coupon_amt))
    expected = {(names[key[0]], *key, len(a), *map(total, zip(*a)), len(b), *map(total, zip(*b)))
                for key, (a, b) in groups.items() if a and 0 < len(b) <= len(a)}
    got = found(net_sales.returned_purchases_by_year(Tables(spark, dense), refund_factor=1))
    assert expected and len(expected) < len(groups) and len(got) == len(expected) and set(got) == expected
