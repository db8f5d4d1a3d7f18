"""Removal of long byte strings that occur more than once in a corpus.

A string of LENGTH bytes is repeated if it also starts at another place, in the
same document or another. Finding that for every position by sorting suffixes
would compare all bytes of the corpus many times. Here suffixes are compared
only at anchors, and intervals of positions are refined until each is decided:

* The anchor of a string is the position in it whose next bytes have the
  smallest hash. Equal strings have equal anchors, so positions whose strings
  share an anchor are compared as one block.
* The bytes that all strings of a block share are its core, the bytes that they
  cover together its extent. A block whose core is unique holds no repeat. A
  block whose extent occurs twice is repeated as a whole. Only what is left,
  blocks at the edge of a repeat, is refined to single positions.

Most blocks of a corpus have a unique core. The texts are therefore read twice:
first only cores are counted, then only blocks are written whose core may be
repeated, as a bit array of fixed size tells. Where many repeated cores fill that
array, more unique blocks pass; the counts that follow leave them out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import frugal, mix, range_hashes, text_chunks
from quarry.llm.workspace import Workspace, join_small
from quarry.sources.tables import read_table

LENGTH = 400
ANCHOR_BYTES = 32
BLOCK = 92
FILTER_BITS = 1 << 28  # 32 MB
BITMAP_BITS = 1 << 15  # of one row of Spark's bitmap functions


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values, from running minima of
    blocks in both directions."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def find_blocks(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """(document, first start, last start, core hash, extent hash) of each block
    of string starts."""
    nothing = np.empty(0, np.int64)
    if len(data) < length:
        return nothing, nothing, nothing, nothing, nothing
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    near = range_hashes(data, at, at + ANCHOR_BYTES)
    anchor = (_least_in_window(near & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64), length - ANCHOR_BYTES + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.arange(len(anchor))
    level = (anchor - start) // BLOCK
    sizes = np.diff(offsets)
    left = np.repeat(offsets[1:], sizes)[:len(anchor)] - start
    inside = left >= length
    key = anchor * 8 + level
    opens = inside.copy()
    opens[1:] &= (key[1:] != key[:-1]) | ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= (key[1:] != key[:-1]) | ~inside[1:]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    core = anchor[first] - level[first] * BLOCK
    place = mix((level[first] + 1).astype(np.uint64))
    shape = mix(((anchor[first] - first) * 1024 + last - first).astype(np.uint64))
    return (np.searchsorted(offsets, first, "right") - 1, first, last,
            range_hashes(data, core, core + length - BLOCK + 1) + place, range_hashes(data, first, last + length) + shape)


def _emit_cores(length: int):
    """The core of every block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0), 1 << 19):
                yield pa.RecordBatch.from_arrays([pa.array(find_blocks(data, offsets, length)[3].view(np.int64))], ["core"])
    return run


def mark_cores(cores: DataFrame) -> np.ndarray:
    """A bit array of FILTER_BITS in which the last bits of each core are set."""
    place = F.col("core").bitwiseAND(F.lit(FILTER_BITS - 1))
    maps = cores.select(F.floor(place / BITMAP_BITS).cast("int").alias("part"), (place % BITMAP_BITS).alias("bit")).repartition("part").groupBy(
        "part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    marks = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for part, bits in maps.collect():
        marks[part] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def _emit_blocks(length: int, marks: Broadcast):
    """Rows (key, first, last, core, extent) of the blocks whose core is marked;
    starts count from the beginning of the document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1), 1 << 19):
                found = find_blocks(data, offsets, length)
                place = found[3].astype(np.uint64) & np.uint64(FILTER_BITS - 1)
                marked = marks.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1
                doc, first, last, core, extent = (column[marked] for column in found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc + row)), pa.array((first - offsets[doc]).astype(np.int32)),
                     pa.array((last - offsets[doc]).astype(np.int32)), pa.array(core.view(np.int64)), pa.array(extent.view(np.int64))],
                    ["key", "first", "last", "core", "extent"])
    return run


def _emit_strings(length: int):
    """Rows (key, start, string): the hash of every string in the listed blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1), 1 << 19):
                docs, starts = [], []
                for doc in range(len(offsets) - 1):
                    blocks = np.array([(b["first"], b["last"]) for b in batch.column(2)[row + doc].as_py()], np.int64)
                    found = np.unique(np.concatenate([np.arange(a, b + 1) for a, b in blocks]))
                    starts.append(found + offsets[doc])
                    docs.append(np.full(len(found), doc))
                at, doc = np.concatenate(starts), np.concatenate(docs)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc + row)), pa.array((at - offsets[doc]).astype(np.int32)),
                     pa.array(range_hashes(data, at, at + length).view(np.int64))], ["key", "start", "string"])
    return run


def _merge_spans(length: int):
    """One row (key, starts, ends) per document: the bytes that its repeated
    strings cover, as maximal runs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = [], []
            lists = batch.column(1)
            cuts, values = lists.offsets.to_numpy(), lists.values
            first, last = (values.field(k).to_numpy().astype(np.int64) for k in (0, 1))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                order = np.argsort(first[a:b])
                begin, end = first[a:b][order], np.maximum.accumulate(last[a:b][order]) + length
                opens = np.concatenate(([True], begin[1:] > end[:-1]))
                starts.append(begin[opens])
                ends.append(end[np.concatenate((opens[1:], [True]))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(starts, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64()))],
                                             ["key", "starts", "ends"])
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column(1)):
            kept, removed, spans = [], [], []
            for doc, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                starts, ends = (batch.column(k)[row + doc].as_py() or [] for k in (2, 3))
                parts = [data[a + x:a + y].tobytes() for x, y in zip([0, *ends], [*starts, b - a], strict=True)]
                kept.append(b"".join(parts))
                removed.append(sum(ends) - sum(starts))
                spans.append(len(starts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(kept)), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept``, the remaining bytes. Every byte that a repeated
    string of ``length`` bytes covers is removed, its first occurrence included.

    A NULL text is empty. Texts shorter than ``length`` stay whole. Repeated
    rows are documents of their own, so they remove each other's text.
    """
    if length < 4 * BLOCK:
        raise ValueError(f"length must be at least {4 * BLOCK}")
    work = Workspace(docs.sparkSession, "repeats")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).withColumn("key", F.xxhash64("id", "text"))
    twice = lambda table, column: table.groupBy(column).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(column)
    cores = work.save("cores", twice(docs.select("text").mapInArrow(frugal(_emit_cores(length)), "core long"), "core"))
    marks = docs.sparkSession.sparkContext.broadcast(mark_cores(cores))
    blocks = work.save("blocks", docs.select("key", "text").mapInArrow(
        frugal(_emit_blocks(length, marks)), "key long, first int, last int, core long, extent long"))
    marks.unpersist()
    # One row per different block, with one of its places: the three values of "first" come from the same row.
    kinds = work.save("kinds", blocks.groupBy("core", "extent").agg(F.count(F.lit(1)).alias("n"), *(F.first(c).alias(c) for c in ("key", "first", "last"))))
    whole = join_small(blocks, work.save("extents", kinds.filter("n > 1").select("extent")), ["extent"], "left_semi")
    edge_cores = work.save("edge_cores", kinds.groupBy("core").agg(F.sum("n").alias("n"), F.min("n").alias("least")).filter("n > 1 and least = 1").select("core"))
    refined = work.save("refined", join_small(kinds, edge_cores, ["core"], "left_semi").groupBy("key").agg(
        F.collect_list(F.struct("first", "last")).alias("blocks")))
    strings = work.save("strings", join_small(docs.select("key", "text"), refined, ["key"], "inner").select("key", "text", "blocks").mapInArrow(
        frugal(_emit_strings(length)), "key long, start int, string long"))
    single = join_small(strings, work.save("repeated", twice(strings, "string")), ["string"], "left_semi")
    covered = whole.select("key", "first", "last").union(single.select("key", "start", "start"))
    spans = work.save("spans", covered.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("spans")).mapInArrow(
        frugal(_merge_spans(length)), "key long, starts array<long>, ends array<long>"))
    work.drop("cores", "blocks", "kinds", "strings", "refined")
    return join_small(docs, spans, ["key"], "left").select("id", "text", "starts", "ends").mapInArrow(
        frugal(_cut), "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)


def run(spark: SparkSession, root: str) -> DataFrame:
    """What is left of the ``documents`` without their repeated strings."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
