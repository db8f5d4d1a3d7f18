"""Joins of generated ranges: their plans and counts."""

from __future__ import annotations

from quarry.plans import microbench


def test_copied_rows_are_not_broadcast(spark):
    joins = microbench.join_performance(spark, 1000)
    assert "Broadcast" not in joins._jdf.queryExecution().executedPlan().toString()
    fanout = joins.filter("variant = 'fanout'").collect()
    assert {r["setting"]: r["matched_rows"] for r in fanout} == {str(m): 1000 * m for m in (1, 2, 4, 8, 16)}


def test_every_variant_merges_and_counts_all_rows(spark):
    joins = microbench.join_performance(spark, 500).filter("variant <> 'fanout'")
    assert joins._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") >= 8
    assert [r["matched_rows"] for r in joins.collect()] == [500] * 8
