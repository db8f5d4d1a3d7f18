"""Reports on nested part and customer records against plain Python loops over
the odd tables and rows invented here."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal
from statistics import mean

import pytest

from quarry.plans import wholesale
from quarry.sources.tables import Tables
from tests.dense import found, total


class Wholesale:
    def __init__(self, t):
        self.parts, self.customers = t.wholesale_part.collect(), t.wholesale_customer.collect()
        self.part = {p.p_partkey: p for p in self.parts}
        self.nations = {n.n_nationkey: n.n_name for n in t.nation.collect()}
        regions = {r.r_regionkey: r.r_name for r in t.region.collect()}
        self.regions = {n.n_nationkey: regions[n.n_regionkey] for n in t.nation.collect()}
        self.supplier = {s.s_suppkey: s for p in self.parts for s in p.suppliers}
        self.lines = [(c, o, x) for c in self.customers for o in c.orders for x in o.lines]

    def nation_of(self, suppkey):
        return self.nations.get(self.supplier[suppkey].s_nationkey) if suppkey in self.supplier else None


@pytest.fixture(scope="module", params=["odd", "many"])
def folder(request, spark, odd, tmp_path_factory):
    """The odd tables, and the same with many more parts and orders that match."""
    if request.param == "odd":
        return odd
    t, rng, path = Tables(spark, odd), random.Random(4), str(tmp_path_factory.mktemp("wholesale"))
    parts, customers = [p.asDict(recursive=True) for p in t.wholesale_part.collect()], [c.asDict(recursive=True) for c in t.wholesale_customer.collect()]
    for p in parts:
        p["p_name"] = rng.choice(["forest green pale", "dark green forest", "forest red x", p["p_name"]])
        p["p_type"], p["p_size"] = rng.choice([("ECONOMY ANODIZED STEEL", 15), ("SMALL PLATED BRASS", 15), (p["p_type"], p["p_size"])])
        p["p_brand"], p["p_container"] = rng.choice([("Brand#23", "MED BOX"), ("Brand#12", "SM BOX"), (p["p_brand"], p["p_container"])])
        for s in p["suppliers"]:
            s["s_nationkey"] = [3, 6, 7, 20, s["s_suppkey"] % 25][s["s_suppkey"] % 5]
            s["ps_supplycost"] = Decimal(s["s_suppkey"] % 3 * 100 + 5)
    for o in (o for c in customers for o in c["orders"]):
        for x in o["lines"]:
            if rng.random() < 0.7:
                part = rng.choice(parts)
                x["l_partkey"], x["l_suppkey"] = part["p_partkey"], rng.choice(part["suppliers"])["s_suppkey"]
                x["l_receiptdate"] = rng.choice([x["l_receiptdate"], x["l_commitdate"]])
            x["l_quantity"] = rng.choice([1, x["l_quantity"]])
    for name, rows in (("wholesale_part", parts), ("wholesale_customer", customers)):
        spark.createDataFrame(rows, t[name].schema).write.parquet(f"{path}/{name}")
    for name in ("nation", "region"):
        t[name].write.parquet(f"{path}/{name}")
    return path


@pytest.fixture(scope="module")
def data(spark, folder):
    return Wholesale(Tables(spark, folder))


def check(report, expected):
    got = found(report)
    assert len(expected) and len(got) == len(expected) and set(got) == set(expected)


def earned(line):
    return line.l_extendedprice * (1 - line.l_discount)


def test_profit_by_nation(spark, folder, data):
    sums = defaultdict(Decimal)
    for _, o, x in data.lines:
        part = data.part.get(x.l_partkey)
        for s in part.suppliers if part and "green" in part.p_name else []:
            if s.s_suppkey == x.l_suppkey:
                sums[data.nations[s.s_nationkey], o.o_orderdate.year] += earned(x) - s.ps_supplycost * x.l_quantity
    check(wholesale.run_profit_by_nation(spark, folder), [(*key, value) for key, value in sums.items()])


def test_excess_stock(spark, folder, data):
    shipped = defaultdict(int)
    for _, _, x in data.lines:
        if x.l_shipdate and x.l_shipdate.year == 1994:
            shipped[x.l_partkey, x.l_suppkey] += x.l_quantity
    expected = {(s.s_suppkey, s.s_name, s.s_address) for p in data.parts if p.p_name.startswith("forest") for s in p.suppliers
                if data.nations[s.s_nationkey] == "NATION_3" and s.ps_availqty is not None
                and (p.p_partkey, s.s_suppkey) in shipped and s.ps_availqty > shipped[p.p_partkey, s.s_suppkey] / 2}
    check(wholesale.run_excess_stock(spark, folder), expected)


def test_buckets_spare_the_stock_a_shuffle(spark, odd):
    """Only the order lines are moved to the stored table's buckets."""
    t = Tables(spark, odd)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        lines = wholesale.order_lines(t.wholesale_customer).selectExpr("l_partkey as p_partkey", "l_suppkey as s_suppkey", "l_quantity")
        plan = lines.join(wholesale.store_stock(t.wholesale_part), ["p_partkey", "s_suppkey"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_market_share(spark, folder, data):
    volumes = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for c, o, x in data.lines:
        part = data.part.get(x.l_partkey)
        if part and part.p_type == "ECONOMY ANODIZED STEEL" and o.o_orderdate.year in (1995, 1996) and data.regions[c.c_nationkey] == "AMERICA":
            volumes[o.o_orderdate.year][0] += earned(x)
            volumes[o.o_orderdate.year][1] += earned(x) * (data.nation_of(x.l_suppkey) == "NATION_6")
    assert volumes and dict(found(wholesale.run_market_share(spark, folder))) == pytest.approx({y: float(own / whole) for y, (whole, own) in volumes.items()})


def test_cheapest_suppliers(spark, folder, data):
    expected = []
    for p in data.parts:
        near = [s for s in p.suppliers if data.regions[s.s_nationkey] == "EUROPE"]
        if p.p_size == 15 and p.p_type.endswith("BRASS") and near:
            expected += [(s.s_acctbal, s.s_name, data.nations[s.s_nationkey], p.p_partkey, s.s_suppkey, p.p_mfgr, s.s_address, s.s_phone, s.s_comment)
                         for s in near if s.ps_supplycost == min(n.ps_supplycost for n in near)]
    check(wholesale.run_cheapest_suppliers(spark, folder), expected)


def test_valuable_stock(spark, folder, data):
    held = {p.p_partkey: total(s.ps_supplycost * s.ps_availqty for s in p.suppliers if data.nations[s.s_nationkey] == "NATION_7" and s.ps_availqty is not None)
            for p in data.parts}
    bar = total(held.values()) / 10_000
    check(wholesale.run_valuable_stock(spark, folder), [(p, value) for p, value in held.items() if value is not None and value > bar])


def test_suppliers_without_complaints(spark, folder, data):
    groups = defaultdict(set)
    for p in data.parts:
        if p.p_brand != "Brand#45" and not p.p_type.startswith("MEDIUM POLISHED") and p.p_size in (49, 14, 23, 45, 19, 3, 36, 9):
            groups[p.p_brand, p.p_type, p.p_size] |= {s.s_suppkey for s in p.suppliers if "Complaints" not in (s.s_comment or "").partition("Customer")[2]}
    check(wholesale.run_suppliers_without_complaints(spark, folder), [(*key, len(value)) for key, value in groups.items() if value])


def test_small_order_loss(spark, folder, data):
    sizes = defaultdict(list)
    for _, _, x in data.lines:
        sizes[x.l_partkey].append(x.l_quantity)
    loss = total(x.l_extendedprice for _, _, x in data.lines if x.l_partkey in data.part and x.l_quantity < mean(sizes[x.l_partkey]) / 5
                 and (data.part[x.l_partkey].p_brand, data.part[x.l_partkey].p_container) == ("Brand#23", "MED BOX"))
    assert found(wholesale.run_small_order_loss(spark, folder)) == [(pytest.approx(float(loss) / 7),)]


def test_banded_revenue(spark, folder, data):
    def fits(p, x):
        return any(p.p_brand == brand and p.p_container in containers and low <= x.l_quantity <= high and 1 <= (p.p_size or 0) <= size
                   for brand, containers, low, high, size in wholesale.BANDS)
    revenue = total(earned(x) for _, _, x in data.lines if x.l_shipmode in ("AIR", "AIR REG") and x.l_shipinstruct == "DELIVER IN PERSON"
                    and x.l_partkey in data.part and fits(data.part[x.l_partkey], x))
    assert found(wholesale.run_banded_revenue(spark, folder)) == [(revenue,)]


def test_lone_late_suppliers(spark, folder, data):
    waits = defaultdict(int)
    for o in (o for c in data.customers for o in c.orders if o.o_orderstatus == "F"):
        late = [x for x in o.lines if x.l_receiptdate and x.l_commitdate and x.l_receiptdate > x.l_commitdate]
        for x in late:
            if data.nation_of(x.l_suppkey) == "NATION_20" and {y.l_suppkey for y in late} == {x.l_suppkey} != {y.l_suppkey for y in o.lines}:
                waits[x.l_suppkey] += 1
    check(wholesale.run_lone_late_suppliers(spark, folder), [(s, data.supplier[s].s_name, n) for s, n in waits.items()])


def test_idle_customers(spark, folder, data):
    listed = [c for c in data.customers if (c.c_phone or "")[:2] in ("13", "31", "23", "29", "30", "18", "17") and c.c_acctbal is not None]
    bar, groups = mean(c.c_acctbal for c in listed if c.c_acctbal > 0), defaultdict(list)
    for c in listed:
        if c.c_acctbal > bar and not c.orders:
            groups[c.c_phone[:2]].append(c.c_acctbal)
    check(wholesale.run_idle_customers(spark, folder), [(code, len(v), sum(v)) for code, v in groups.items()])


def test_empty_tables(spark, odd):
    t = Tables(spark, odd)
    none = t.wholesale_customer.limit(0)
    assert found(wholesale.banded_revenue(t.wholesale_part, none)) == found(wholesale.small_order_loss(t.wholesale_part, none)) == [(None,)]
    assert found(wholesale.lone_late_suppliers(t.wholesale_part, none, t.nation)) == found(wholesale.idle_customers(none)) == []
