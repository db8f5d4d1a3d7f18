"""Importance resampling against a plain Python version on invented texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from quarry.llm import plain_words, resampling

DOCS = "doc_id long, text string, score string"


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def expected(docs, target, percent=25):
    counts = [Counter(crc32(f.encode()) % 10_000 for t in texts for f in features(t)) for texts in ([d[1] for d in docs], target)]
    total, total_target = (float(sum(c.values())) for c in counts)
    gain = [math.floor(1000 * math.log((counts[1][b] + 1.0) * (total + 10_000) / ((counts[0][b] + 1.0) * (total_target + 10_000))))
            for b in range(10_000)]
    rows = []
    for doc_id, text, _ in docs:
        found = features(text)
        weight = sum(gain[crc32(f.encode()) % 10_000] for f in found) // len(found) if found else 0
        noise = (int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(noise)))))
    able = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], -2**63 if r[0] is None else r[0]))
    return rows, able[:len(able) * percent // 100]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["solve", "the", "equation", "Haus", "ÉTÉ", "x2", "red", "blue", "sum", "of", "naïve", "then"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(0, 60))), "kept") for i in range(300)]
    docs += [(300, None, None), (301, "", None), (302, ", . !", None), (None, "the sum of " * 20, None), (7, docs[7][1], "again")]
    docs.append((400, "long text, " * 150_000, None))
    return docs, ["Solve the equation, then sum of x2", None, "the sum of the equation"]


@pytest.mark.parametrize("sorted_rows", [100_000, 10])
def test_equals_plain_version(spark, texts, monkeypatch, sorted_rows):
    monkeypatch.setattr(resampling, "SORTED_ROWS", sorted_rows)
    docs, target = texts
    got = [tuple(r) for r in resampling.resample(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame([(t,) for t in target], "text string")).collect()]
    rows, drawn = expected(docs, target)
    assert Counter(r[:4] for r in got) == Counter(rows)
    assert [r[:4] for r in sorted((r for r in got if r[4]), key=lambda r: r[4])] == drawn
    assert sorted(r[4] for r in got if r[4]) == list(range(1, len(drawn) + 1))


@pytest.mark.parametrize("values", [[5] * 900 + [6] * 100, list(range(1000)), [1, 2] * 500])
def test_place_is_found_by_bracketing(spark, monkeypatch, values):
    monkeypatch.setattr(resampling, "SORTED_ROWS", 3)
    rows = [(v, i) for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "a long, b long").cache()
    for place in (1, 500, 900, 901, 1000):
        assert resampling.find_place(table, ["a", "b"], place) == sorted(rows)[place - 1]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    docs = spark.createDataFrame([(1, "a b " * 30, None), (2, "c d " * 30, None)], DOCS)
    assert resampling.resample(none, docs).collect() == []
    assert sorted(r["rank"] for r in resampling.resample(docs, none, percent=100).collect()) == [1, 2]


def test_words_do_not_depend_on_block_size():
    text = "One, two-three É4 5 ".encode() * 50
    whole = [w for block in plain_words.word_blocks(text) for w in block]
    assert whole == ["one".encode(), b"two", b"three", "É4".encode(), b"5"] * 50
    assert [w for block in plain_words.word_blocks(text, 7) for w in block] == whole
