"""The prefix tree against nested dictionaries in plain Python. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from quarry.llm.prefix_trie import SlotTable, digest_ends, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def expected(conversations):
    members, children, sums = defaultdict(list), defaultdict(set), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for path in filter(None, members):
        children[path[:-1]].add(path)
    rows = set()
    for path in sorted(members, key=len, reverse=True):
        leaves = sum(sums[child][0] for child in children[path]) or 1
        saved = sum(sums[child][1] for child in children[path]) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        sums[path] = leaves, saved
        ends = ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
        rows.add((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(children[path]),
                  leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(11)
    said = [("user", "hi"), ("assistant", "hello"), ("user", "été"), ("", ""), ("user", "a longer question")]
    made = {conv: [said[min(int(rng.expovariate(1)), 4)] for _ in range(rng.randrange(1, 7))] for conv in range(-5, 200)}
    made |= {conv: [("user", "hi"), ("assistant", "hello"), ("user", "hi")] for conv in range(20_000, 20_120)}
    return made | {500: [("user", "again")] * 700, 501: [("user", "again")] * 650, 600: []}


@pytest.mark.parametrize("limits", [{}, {"large_branch": 60, "shard_nodes": 30}])
def test_equals_nested_dictionaries(spark, conversations, limits):
    rows = [(conv, None if at == 0 else at, role or None, text or None, "other")
            for conv, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", None)], TURNS)
    ids = spark.createDataFrame([(conv,) for conv in [*conversations, 600, None]], "conv_id long")
    got = [tuple(r) for r in prefix_trie(turns, ids, **limits).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(conversations)


def test_no_conversations_and_only_silent_ones(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).collect() == []
    silent = spark.createDataFrame([(4,), (30,)], "conv_id long")
    assert [tuple(r) for r in prefix_trie(none, silent).collect()] == list(expected({4: [], 30: []}))


def test_slots_are_minimal_perfect_and_verified():
    keys = np.random.default_rng(1).integers(0, 2**63, (50_000, 2), dtype=np.uint64)
    table = SlotTable(keys[:40_000])
    assert np.array_equal(np.sort(table.slots), np.arange(40_000))
    assert np.array_equal(table.find(keys), np.concatenate([table.slots, np.full(10_000, -1)]))
    with pytest.raises(ValueError):
        SlotTable(keys[[0, 1, 0]])


def test_ids_of_many_ranges_are_joined_in_order(spark):
    ids = [5, 100, 99_999, 1_000_000, 2_000_000, -7]
    ends = spark.createDataFrame([(1, 2, i) for i in ids] + [(3, 4, 9)], "x long, y long, conv_id long")
    text = ",".join(map(str, sorted(ids)))
    assert {tuple(r) for r in digest_ends(ends).collect()} == {
        (1, 2, hashlib.sha256(text.encode()).hexdigest()), (3, 4, hashlib.sha256(b"9").hexdigest())}
