"""Benchmark decontamination by templates.

A benchmark question that was copied with other numbers, names or units is
still a leak. Texts are therefore compared as templates: each number, unit and
name becomes a placeholder of its type. Any word with a capital counts as a
name, since a name can also open a sentence. Windows of template words are hashed
and joined with the benchmark's. A document that shares most windows of an item
is then checked for slot consistency: one value of the item must always have
been replaced by the same value in the document. Chance matches of templates
fail this check. A template can occur at several places of a document, so the
check is made for each alignment of the item with the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import find_words, frugal, lower_ascii, range_hashes, text_chunks, window_hashes
from quarry.llm.workspace import Workspace, join_small
from quarry.sources.tables import read_table

WINDOW = 8
MIN_SHARE = 0.5

# Words by which parts of one copy may be shifted against each other.
MAX_SHIFT = 16

# Benchmark windows are sent to every task in blocks of this many (8 bytes each).
BLOCK_WINDOWS = 4_000_000

UNITS = ("mm cm m km in ft yd mi mile miles inch inches feet foot yards metre metres meter meters mg g kg t lb lbs oz "
         "ml l litre litres liter liters gallon gallons s sec second seconds min minute minutes h hour hours day days "
         "week weeks month months year years mph km/h kmh percent usd eur dollar dollars euro euros cent cents").split()

_NUMBER, _UNIT, _NAME = (np.uint64(k * 0x9E3779B97F4A7C15 % 2**64) for k in (11, 13, 17))
_RANGES = np.arange(256)
_DIGIT = (_RANGES >= 48) & (_RANGES <= 57)
_LETTER = ((_RANGES | 32) >= 97) & ((_RANGES | 32) <= 122) | (_RANGES >= 128)
_NUMERIC = _DIGIT | np.isin(_RANGES, list(b".,:/%-"))
# Upper-case letters among the characters of one or two bytes.
_UPPER = np.array([chr(code).isupper() for code in range(0x800)])


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    return find_words(data, np.array([0, len(data)])).hashes


def template_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(template word, original word, whether it is a slot, first word of each
    document). Punctuation around words is left out, ASCII case is ignored."""
    words = find_words(data, offsets)
    core = np.flatnonzero(_DIGIT[data] | _LETTER[data])
    if not len(core):
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, bool), np.zeros(len(offsets), np.int64)
    left, right = np.searchsorted(core, words.starts), np.searchsorted(core, words.ends)
    real = right > left
    left, right, starts = left[real], right[real], words.starts[real]
    begins, ends = core[left], core[right - 1] + 1
    original = range_hashes(lower_ascii(data), begins, ends)
    count = lambda marked: np.concatenate(([0], np.cumsum(marked[data])))
    numeric, digits = count(_NUMERIC), count(_DIGIT)
    number = (numeric[ends] - numeric[begins] == ends - begins) & (digits[ends] > digits[begins])
    unit = np.isin(original, _unit_hashes())
    unit[1:] &= number[:-1]
    unit[:1] = False
    lead, following = data[begins].astype(np.int64), data[np.minimum(begins + 1, len(data) - 1)]
    wide = (lead >= 0xC2) & (lead < 0xE0)
    name = _UPPER[np.where(wide, (lead & 0x1F) << 6 | following & 0x3F, np.where(lead < 0x80, lead, 0))]
    value = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], original)
    return value, original, number | unit | name, np.searchsorted(starts, offsets)


def _windows(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(row, position in the row, template hash, start word, originals, slots)
    of every window that is at least half literal."""
    for first_row, data, offsets in text_chunks(texts, 1 << 18):
        value, original, slot, first = template_words(data, offsets)
        if len(value) < size:
            continue
        hashes = window_hashes(value, size)
        at = np.arange(len(hashes))
        row = np.searchsorted(first, at, "right") - 1
        slots = np.concatenate(([0], np.cumsum(slot)))
        keep = (at + size <= first[row + 1]) & (2 * (slots[size:] - slots[:-size]) <= size)
        at, row = at[keep], row[keep]
        yield row + first_row, at - first[row], hashes[keep], at, original, slot


def _find(size: int, wanted=None):
    """Rows (id, size, template, place, slots) of the windows whose template is
    in ``wanted``, or of all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, place, hashes, at, original, slot in _windows(batch.column(1), size):
                if wanted is not None:
                    near = np.minimum(np.searchsorted(wanted.value, hashes), len(wanted.value) - 1)
                    hit = wanted.value[near] == hashes
                    row, place, hashes, at = row[hit], place[hit], hashes[hit], at[hit]
                slots = [original[k:k + size][slot[k:k + size]].view(np.int64) for k in at.tolist()]
                if len(row):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row)), pa.array(hashes.view(np.int64)), pa.array(place.astype(np.int32)),
                         pa.array(slots, pa.list_(pa.int64()))], ["id", "template", "place", "slots"])
    return run


_FOUND = "id long, template long, place int, slots array<long>"


def _merge(alignments: list[dict[int, set[tuple[int, int]]]]) -> tuple[int, int]:
    """(item windows covered, values changed) by ``alignments``, taken in order.
    Each adds the windows that are not covered yet, unless one of their values
    was replaced by another value before."""
    covered: set[int] = set()
    replaced: dict[int, int] = {}
    for windows in alignments:
        fresh = windows.keys() - covered
        pairs = set().union(*(windows[k] for k in fresh))
        values = dict(pairs)
        if len(values) == len(pairs) and all(replaced.get(old, new) == new for old, new in pairs):
            covered |= fresh
            replaced |= values
    return len(covered), sum(old != new for old, new in replaced.items())


def best_alignment(hits: list[dict]) -> tuple[int, int]:
    """(item windows covered, values changed) of the best copy of an item among
    the ``hits`` of a document (place, item_place, slots, item_slots).

    Every alignment is tried with those near it, so other text in the document
    cannot hide a copy. All are also tried together, from the first one on, as
    the parts of an item can be far apart."""
    by_shift: dict[int, dict[int, set[tuple[int, int]]]] = {}
    for hit in hits:
        windows = by_shift.setdefault(hit["place"] - hit["item_place"], {})
        windows.setdefault(hit["item_place"], set()).update(zip(hit["item_slots"], hit["slots"], strict=True))
    near = sorted(range(-MAX_SHIFT, MAX_SHIFT + 1), key=abs)
    tries = [[by_shift[shift + k] for k in near if shift + k in by_shift] for shift in by_shift]
    tries.append([by_shift[shift] for shift in sorted(by_shift)])
    return max(map(_merge, tries), key=lambda found: (found[0], -found[1]))


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        best = [best_alignment(hits.as_py()) for hits in batch.column(3)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array([n for n, _ in best], pa.int64()), pa.array([changed for _, changed in best], pa.int64())],
            ["id", "item", "windows", "n", "n_changed"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", size: int = WINDOW,
               min_share: float = MIN_SHARE) -> DataFrame:
    """One row per document and benchmark item that it leaks: ``id_col``,
    ``item_col``, ``share`` (part of the item's windows found in the document)
    and ``n_changed`` (slot values that differ from the item's). Documents
    without a leak have no row.

    An item with fewer than ``size`` words, or with mostly placeholders, has
    no window and is never reported; neither are NULL texts or ids. Repeated
    rows count once.
    """
    spark = docs.sparkSession
    named = lambda table, key, text: table.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).filter(
        "id is not null and text is not null")
    items = named(benchmark, item_col, item_text_col).mapInArrow(frugal(_find(size)), _FOUND).dropDuplicates(["id", "place", "template"]).select(
        F.col("id").alias("item"), "template", F.col("place").alias("item_place"), F.col("slots").alias("item_slots"))
    templates = items.select("template").distinct()
    blocks = max(1, -(-templates.count() // BLOCK_WINDOWS))
    found = None
    for block in range(blocks):
        part = templates.filter(F.pmod(F.xxhash64("template"), F.lit(blocks)) == block).toPandas()["template"]
        wanted = spark.sparkContext.broadcast(np.sort(part.to_numpy(np.int64).view(np.uint64)))
        if len(part):
            hits = named(docs, id_col, text_col).mapInArrow(frugal(_find(size, wanted)), _FOUND)
            found = hits if found is None else found.union(hits)
    if found is None:
        found = spark.createDataFrame([], _FOUND)
    matched = found.join(items, "template")
    pairs = matched.groupBy("id", "item").agg(F.collect_list(F.struct("place", "item_place", "slots", "item_slots")).alias("hits"))
    sizes = items.groupBy("item").agg(F.countDistinct("item_place").alias("windows"))
    likely = pairs.join(sizes, "item").filter(F.size(F.array_distinct("hits.item_place")) / F.col("windows") >= min_share)
    return likely.select("id", "item", "windows", "hits").mapInArrow(
        frugal(_align), "id long, item long, windows long, n long, n_changed long").withColumn("share", F.col("n") / F.col("windows")).filter(
        F.col("share") >= min_share).select(F.col("id").alias(id_col), F.col("item").alias(item_col), "share", "n_changed")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that leak a benchmark item."""
    work = Workspace(docs.sparkSession, "leaks")
    leaked = work.save("leaked", find_leaks(docs, benchmark).select("doc_id").distinct())
    return join_small(docs, leaked, ["doc_id"], "left_anti")


def run(spark: SparkSession, root: str) -> DataFrame:
    """Items of ``benchmark`` that leaked into ``documents``."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
