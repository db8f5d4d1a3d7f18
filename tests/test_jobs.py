"""Jobs whose answer SQL cannot state: checked by brute force in Python, by
exact round trips, and on small hand-made rows with NULLs, repeats and ties."""

from __future__ import annotations

import decimal
import os
import re
import uuid
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.operators.fingerprint import fingerprint
from quarry.plans import keyvalue, loading, retail, sorting
from quarry.sources import catalog
from quarry.sources.delimited import parse_web_returns
from quarry.sources.sinks import write_partitioned


def fresh(tmp_path, name):
    return str(tmp_path / f"{name}-{uuid.uuid4().hex[:8]}")


# ---------------------------------------------------------------------------
# NOT IN


def test_not_in_is_empty_when_a_returning_customer_is_null(spark):
    sales = spark.createDataFrame([(1,), (2,), (None,), (2,)], "ss_customer_sk bigint")
    returns = spark.createDataFrame([(1,), (None,)], "sr_customer_sk bigint")
    assert retail.customers_never_returning(sales, returns).collect() == []


def test_not_in_keeps_customers_never_returning(spark):
    sales = spark.createDataFrame([(1,), (2,), (None,), (2,), (3,)], "ss_customer_sk bigint")
    returns = spark.createDataFrame([(1,), (1,)], "sr_customer_sk bigint")
    got = sorted(r[0] for r in retail.customers_never_returning(sales, returns).collect())
    assert got == [2, 3]


def test_not_in_with_no_returns_keeps_all(spark):
    sales = spark.createDataFrame([(5,), (6,)], "ss_customer_sk bigint")
    returns = spark.createDataFrame([], "sr_customer_sk bigint")
    assert sorted(r[0] for r in retail.customers_never_returning(sales, returns).collect()) == [5, 6]


# ---------------------------------------------------------------------------
# fingerprint


def _py_fingerprint(rows):
    total = 0
    for row in rows:
        text = ",".join(str(v) for v in row if v is not None)
        total += zlib.crc32(text.encode("utf-8"))
    return total if rows else None


def test_fingerprint_ignores_order_and_skips_nulls(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("b", "c"), ("b", "c")], "x string, y string")
    row = fingerprint(df).first()
    assert row["row_count"] == 4
    assert row["fingerprint"] == _py_fingerprint([("a",), ("a",), ("b", "c"), ("b", "c")])
    assert fingerprint(df.orderBy(F.desc("x")).repartition(3)).first() == row


def test_fingerprint_of_empty_table_is_null(spark):
    row = fingerprint(spark.createDataFrame([], "x string")).first()
    assert row["row_count"] == 0 and row["fingerprint"] is None


def test_fingerprint_of_store_sales_matches_python(spark, odd):
    table = pq.read_table(f"{odd}/store_sales.parquet").to_pylist()
    expected = _py_fingerprint([tuple(r.values()) for r in table])
    got = fingerprint(spark.read.parquet(f"{odd}/store_sales.parquet")).first()
    assert got["row_count"] == len(table)
    assert got["fingerprint"] == expected


# ---------------------------------------------------------------------------
# delimited parsing (hand-made lines, invented for the test)


def _line(fields):
    return "|".join(fields) + "|"


GOOD = ["2451000", "100", "7", "", "", "", "", "", "", "", "", "", "3", "99", "2",
        "10.50", " 1.5 ", "12", "", "", "", "", "", "-3.25"]


def test_parser_types_empty_fields_and_quarantine(spark):
    lines = [
        ("f", 1, _line(GOOD)),
        ("f", 2, _line(GOOD) + "\r"),            # one trailing carriage return is removed
        ("f", 3, ""),                            # empty line
        ("f", 4, _line(GOOD[:-1])),              # cut off: 23 fields
        ("f", 5, _line(GOOD[:15] + ["1.234"] + GOOD[16:])),   # three decimals
        ("f", 6, _line(GOOD[:2] + [""] + GOOD[3:])),          # missing item key
        ("f", 7, _line(GOOD[:14] + ["x"] + GOOD[15:])),       # non-numeric quantity
        ("f", 8, _line(GOOD)),                   # an identical line is kept again
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    rows, bad = parse_web_returns(df)
    rows, bad = rows.collect(), {r["line_no"]: r["reason"] for r in bad.collect()}
    assert len(rows) == 3
    r = rows[0]
    assert r["wr_returned_date_sk"] == 2451000 and r["wr_refunded_customer_sk"] is None
    assert r["wr_return_amt"] == decimal.Decimal("10.50") and r["wr_return_tax"] == decimal.Decimal("1.50")
    assert r["wr_net_loss"] == decimal.Decimal("-3.25") and r["wr_return_quantity"] == 2
    assert set(bad) == {3, 4, 5, 6, 7}
    assert bad[3] == "empty line" and bad[4].startswith("expected 24 fields")
    assert "wr_return_amt" in bad[5] and "wr_item_sk" in bad[6] and "wr_return_quantity" in bad[7]


def test_parser_accounts_for_every_line(spark, odd):
    lines = spark.read.parquet(f"{odd}/web_return_lines.parquet")
    rows, bad = parse_web_returns(lines)
    assert rows.count() + bad.count() == lines.count()


# ---------------------------------------------------------------------------
# partitioned writes and catalog work


def test_partitioned_write_round_trip_and_options(spark, odd, tmp_path):
    sales = spark.read.parquet(f"{odd}/store_sales.parquet")
    path = fresh(tmp_path, "ss")
    assert loading.write_store_sales_partitioned(sales, path)
    counts = loading.partition_row_counts(spark, path, "ss_sold_date_sk", "bigint")
    assert counts.agg(F.sum("row_count")).first()[0] == sales.count()
    assert counts.filter(F.col("ss_sold_date_sk").isNull()).count() == 1
    back = spark.read.parquet(path).select(*sales.columns)
    assert back.exceptAll(sales).count() == 0 and sales.exceptAll(back).count() == 0
    # ignore mode leaves an existing folder untouched
    assert not loading.write_store_sales_partitioned(sales.limit(1), path, mode="ignore")
    assert spark.read.parquet(path).count() == sales.count()
    # dropping NULL keys and capping rows per file
    path2 = fresh(tmp_path, "ss2")
    write_partitioned(sales, path2, ["ss_sold_date_sk"], drop_null_keys=True, max_records_per_file=5)
    stored = spark.read.parquet(path2)
    assert stored.filter(F.col("ss_sold_date_sk").isNull()).count() == 0
    per_file = stored.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert per_file <= 5


def test_register_tables_is_idempotent(spark, sf001, tmp_path):
    root = fresh(tmp_path, "root")
    sales = spark.read.parquet(f"{sf001}/store_sales.parquet")
    write_partitioned(sales, f"{root}/store_sales_by_day", ["ss_sold_date_sk"])
    sales.write.parquet(f"{root}/plain")
    first = catalog.describe_tables(spark, catalog.register_tables(spark, root, database="reg_test"))
    second = catalog.describe_tables(spark, catalog.register_tables(spark, root, database="reg_test"))
    a = sorted(tuple(r) for r in first.collect())
    assert a == sorted(tuple(r) for r in second.collect())
    by_name = {r[0]: r for r in a}
    days = sales.select("ss_sold_date_sk").distinct().count()
    assert by_name["store_sales_by_day"][1:] == (sales.count(), len(sales.columns), days)
    assert by_name["plain"][1:] == (sales.count(), len(sales.columns), 0)


def test_column_statistics_match_brute_force(spark, odd):
    for name in ["store", "item", "file_listing"]:
        df = spark.read.parquet(f"{odd}/{name}.parquet")
        got = {r["column_name"]: r for r in catalog.column_statistics(df, name).collect()}
        rows = [r.asDict() for r in df.collect()]
        for field in df.schema.fields:
            values = [r[field.name] for r in rows]
            present = [v for v in values if v is not None]
            g = got[field.name]
            assert g["row_count"] == len(rows)
            assert g["null_count"] == len(values) - len(present)
            assert g["distinct_count"] == len(set(present))
            if present and isinstance(present[0], str):
                key = lambda s: s.encode("utf-8")
                assert g["min_value"] == min(present, key=key) and g["max_value"] == max(present, key=key)
            if not present:
                assert g["min_value"] is None and g["max_value"] is None


def test_column_statistics_of_odd_values(spark):
    """NULLs, repeats, negative zero, NaN and a column that has no order."""
    nan = float("nan")
    rows = [(1, "b", -0.0, {"k": 1}), (1, "B", -0.0, None), (None, None, nan, None), (None, "b", nan, None)]
    df = spark.createDataFrame(rows, "n int, s string, `x.y` double, m map<string,int>")
    assert sorted(tuple(r) for r in catalog.column_statistics(df, "t").collect()) == [
        ("t", "m", 4, 3, None, None, None), ("t", "n", 4, 2, 1, "1", "1"),
        ("t", "s", 4, 1, 2, "B", "b"), ("t", "x.y", 4, 0, 2, "-0.0", "NaN")]
    assert sorted(tuple(r) for r in catalog.column_statistics(df.limit(0), "t").collect()) == [
        ("t", "m", 0, 0, None, None, None), ("t", "n", 0, 0, 0, None, None),
        ("t", "s", 0, 0, 0, None, None), ("t", "x.y", 0, 0, 0, None, None)]


def test_column_statistics_hold_narrow_rows(spark):
    """No aggregation has a key for each column of the table."""
    df = spark.createDataFrame([tuple(range(20))], ", ".join(f"c{k} int" for k in range(20)))
    plan = catalog.column_statistics(df, "t")._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", plan)
    assert keys and max(len(key.split(", ")) for key in keys) == 2


def test_materialize_creates_once(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/store_sales.parquet")
    dates = spark.read.parquet(f"{sf001}/date_dim.parquet")
    data = loading.sales_of_year(sales, dates)
    catalog.ensure_database(spark, "mat_test")
    first = catalog.materialize_table(spark, "mat_test.store_sales_2000", data).first()
    second = catalog.materialize_table(spark, "mat_test.store_sales_2000", data.limit(1)).first()
    assert first["created"] is True and second["created"] is False
    assert first["row_count"] == second["row_count"] == data.count()


# ---------------------------------------------------------------------------
# total order


def test_global_positions_cover_one_to_n(spark, odd):
    sales = spark.read.parquet(f"{odd}/store_sales.parquet").select("ss_ticket_number", "ss_item_sk", "ss_net_paid")
    rows = keyvalue.kv_sort(sales, ["ss_ticket_number", "ss_item_sk"], partitions=5).collect()
    rows.sort(key=lambda r: r["pos"])
    assert [r["pos"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["ss_ticket_number"], r["ss_item_sk"]) for r in rows]
    assert keys == sorted(keys)


def test_sort_write_and_validate(spark, sf001, tmp_path):
    n = spark.read.parquet(f"{sf001}/store_sales.parquet").count()
    gen = sorting.sort_generate(spark, n, seed=0, partitions=3)
    assert gen.count() == n and gen.select("row_id").distinct().count() == n
    path = fresh(tmp_path, "sorted")
    sorting.sort_total_order(gen, path, files=4)
    placed = sorted(sorting.placement(spark, path).collect(), key=lambda r: (r["file_index"], r["row_in_file"]))
    assert len(placed) == n
    order = [(r["key"], r["row_id"]) for r in placed]
    assert order == sorted(order)
    check = sorting.sort_validate(spark, path).first()
    rows = gen.collect()
    assert check["rows"] == n and check["valid"] and check["disorders"] == 0
    assert check["checksum"] == sum(zlib.crc32((r["key"] + r["payload"]).encode()) for r in rows)
    # the same rows written in a scrambled order are caught
    bad = fresh(tmp_path, "scrambled")
    gen.orderBy(F.desc("key")).coalesce(1).write.parquet(bad)
    assert sorting.sort_validate(spark, bad).first()["disorders"] > 0


def test_generated_records_do_not_depend_on_partitioning(spark):
    a = sorting.sort_generate(spark, 500, seed=3, partitions=1).collect()
    b = sorting.sort_generate(spark, 500, seed=3, partitions=7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    first = {r["row_id"]: r for r in a}[27]
    assert len(first["key"]) == 20 and first["payload"] == f"{27:032d}" + "B" * 58


# ---------------------------------------------------------------------------
# small-file packing


def _greedy(sizes, target):
    out, current, fill = [], 0, 0
    for s in sizes:
        if fill > 0 and fill + s > target:
            current, fill = current + 1, 0
        out.append((current, fill))
        fill += s
    return out


def test_run_records_json_round_trip(spark, odd, tmp_path):
    original = spark.read.parquet(f"{odd}/run_records.parquet")
    path = fresh(tmp_path, "runs")
    loading.write_run_records(original, path, mode="overwrite")
    back = loading.read_run_records(spark, path)
    assert dict(back.dtypes)["tags"].startswith("map")
    key = lambda r: (r["timestamp"], r["iteration"], str(r["results"]))
    assert sorted(back.collect(), key=key) == sorted(original.collect(), key=key)
    folders = {p.name for p in (tmp_path / path.rsplit("/", 1)[1]).iterdir() if p.name.startswith("timestamp=")}
    assert len(folders) == original.select("timestamp").distinct().count()


def test_generators_do_not_depend_on_partitioning(spark):
    from quarry.plans import generators
    a = generators.order_tables(spark, 0.0002)["lineitem"].collect()
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    try:
        b = generators.order_tables(spark, 0.0002)["lineitem"].collect()
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert a and sorted(map(tuple, a)) == sorted(map(tuple, b))
    retail = generators.retail_tables(spark, 0.0005)
    assert len(retail) == 24
    sales = retail["store_sales"]
    assert sales.count() > 0 and sales.filter(F.col("ss_sold_date_sk").isNull()).count() == 0
    returns = retail["store_returns"].join(sales, (F.col("sr_item_sk") == F.col("ss_item_sk"))
                                           & (F.col("sr_order_number") == F.col("ss_order_number")), "left_anti")
    assert returns.count() == 0
