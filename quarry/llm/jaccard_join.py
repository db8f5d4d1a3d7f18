"""Exact near-duplicate join on the Jaccard distance between word-shingle sets.

The join works in the metric space of shingle sets. Unrelated documents are all
at distance 1 from each other, so whole documents make useless first pivots:
every region would need a copy of every document. The first level therefore
uses single shingles as pivots, in one global order with rare shingles first.

* A document belongs to the region of the first of its shingles. It is also
  copied to the regions of the shingles that follow, as far as the triangle
  inequality allows a partner within the distance limit to have its first
  shared shingle there. Two linked documents so meet in the region of the first
  shingle that they share.
* A region that several documents enter is joined by documents as pivots. Every
  member is compared with the pivot; those within the limit join its component.
  Members whose distances to the first pivot differ by more than the limit
  cannot be linked and are never compared.
* A comparison starts with sketches: bitmaps of the shingles, which bound the
  distance from below. Only pairs that may be within the limit go on to an exact
  count of their common shingles. Where a region has many pivots, the members
  bring a brief sketch along, so that pairs beyond the limit are never formed.
* What is left of the region (members in different components) recurses with
  PIVOT_GROWTH times as many pivots, until no two components share a region. A
  group of near copies that are not all linked so ends after a few steps.

Copies of one set are one node, so a large group of copies costs as much as one
document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.words import find_words, frugal, lower_ascii, mix, shingle_sets, text_chunks
from quarry.llm.workspace import Workspace, few_tasks, join_small
from quarry.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75

# A shingle is frequent if this many documents of one block of BLOCK_SHINGLES
# hold it. That bounds the list of frequent shingles, whatever the table's size.
BLOCK_SHINGLES = 2_000_000
BLOCK_DOCUMENTS = 4
FREQUENT_LIMIT = 1 << 20

# Bits of a sketch for each shingle, rounded up to a power of two.
SKETCH_BITS, MIN_SKETCH_BITS = 4, 1024

# Each step over the regions has a fixed cost, so few steps with many pivots are
# faster than many with few.
PIVOT_GROWTH = 64

# Documents whose shingles a task holds at once.
SLICE = 1000


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), SLICE):
            yield batch.slice(first, SLICE)


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row in the batch, sorted distinct shingles) of every text."""
    for first, data, offsets in text_chunks(texts, 1 << 18):
        for row, found in enumerate(shingle_sets(find_words(lower_ascii(data), offsets), size), first):
            yield row, found


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit identity of a set, the same for equal sets."""
    return int(mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].view(np.int64))


def _sketch(shingles: np.ndarray) -> bytes:
    size = max(MIN_SKETCH_BITS, 1 << (SKETCH_BITS * len(shingles) - 1).bit_length())
    bits = np.zeros(size, np.uint8)
    bits[shingles & np.uint64(size - 1)] = 1
    return np.packbits(bits).tobytes()


def _bits_apart(x: np.ndarray, y: np.ndarray) -> tuple[int, int]:
    """Bits that only one of two sketches has. The longer one is folded first."""
    size = min(len(x), len(y))
    x, y = (np.bitwise_or.reduce(z.reshape(-1, size)) for z in (x, y))
    return int(np.bitwise_count(x & ~y).sum()), int(np.bitwise_count(y & ~x).sum())


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (node, brief): each sketch folded to MIN_SKETCH_BITS, as 64-bit words."""
    for batch in batches:
        folded = [np.bitwise_or.reduce(np.frombuffer(x.as_buffer(), np.int64).reshape(-1, MIN_SKETCH_BITS // 64)) for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(folded, pa.list_(pa.int64()))], ["node", "brief"])


def _profile(size: int):
    """Rows (is_shingle, id, node, n, sketch): one for each document, and one for each
    shingle that is frequent within a block of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[np.ndarray] = []
        held = 0

        def frequent() -> pa.RecordBatch:
            # Sorted in place: a shingle of enough documents equals the one that far ahead.
            held_sets = np.concatenate(block or [np.empty(0, np.uint64)])
            block.clear()
            held_sets.sort()
            ahead = held_sets[BLOCK_DOCUMENTS - 1:]
            found, counts = np.unique(ahead[ahead == held_sets[:len(ahead)]], return_counts=True)
            found, counts = found.view(np.int64), counts + BLOCK_DOCUMENTS - 1
            return _rows(True, pa.array(found), np.zeros(len(found), np.int64), counts, [None] * len(found))

        for batch in batches:
            nodes, sizes, sketches = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64), [None] * len(batch)
            for row, shingles in _sets(batch.column(1), size):
                nodes[row], sizes[row], sketches[row] = _set_id(shingles), len(shingles), _sketch(shingles)
                block.append(shingles)
                held += len(shingles)
                if held >= BLOCK_SHINGLES:
                    yield frequent()
                    held = 0
            yield _rows(False, batch.column(0), nodes, sizes, sketches)
        yield frequent()
    return run


def _rows(is_shingle: bool, ids: pa.Array, nodes: np.ndarray, sizes: np.ndarray, sketches: list[bytes | None]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(ids), is_shingle)), ids, pa.array(nodes), pa.array(sizes), pa.array(sketches, pa.binary())],
        ["is_shingle", "id", "node", "n", "sketch"])


def _windows(size: int, percent: int, frequent):
    """Rows (pivot, node, n, place): the regions a set enters. ``place`` is the
    pivot's position among the set's shingles, from 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle_ids, ranks = frequent.value
        seen: set[int] = set()
        for batch in _slices(batches):
            pivots, nodes, sizes, places = [], [], [], []
            for _, shingles in _sets(batch.column(0), size):
                n = len(shingles)
                node = _set_id(shingles)
                if not n or node in seen:
                    continue
                seen.add(node)
                reach = n + 1 - -(-n * percent // 100)
                if len(shingle_ids):
                    at = np.minimum(np.searchsorted(shingle_ids, shingles), len(shingle_ids) - 1)
                    rank = np.where(shingle_ids[at] == shingles, ranks[at], 0)
                    if rank.any():
                        shingles = shingles[np.argsort(rank, kind="stable")]
                pivots.append(shingles[:reach].view(np.int64))
                nodes.append(node)
                sizes.append(n)
                places.append(np.arange(1, reach + 1, dtype=np.int32))
            if nodes:
                reaches = [len(x) for x in places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(pivots)), pa.array(np.repeat(np.array(nodes, np.int64), reaches)),
                     pa.array(np.repeat(np.array(sizes, np.int32), reaches)), pa.array(np.concatenate(places))],
                    ["pivot", "node", "n", "place"])
    return run


def _packed_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            packed = [shingles.tobytes() for _, shingles in _sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["node", "shingles"])
    return run


def _bound_distance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (a, b, low): the least distance that the sketches allow."""
    for batch in batches:
        bits = [[np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(k)] for k in (4, 5)]
        sizes = [batch.column(k).to_numpy() for k in (2, 3)]
        apart = np.array([_bits_apart(x, y) for x, y in zip(*bits, strict=True)], np.int64).reshape(-1, 2)
        common = np.minimum(sizes[0] - apart[:, 0], sizes[1] - apart[:, 1])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(1 - common / (sizes[0] + sizes[1] - common))], ["a", "b", "low"])


def _count_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (a, b, common, both): shingles in common, and the sets' sizes added."""
    for batch in batches:
        sets = [[np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(k)] for k in (2, 3)]
        common = [len(np.intersect1d(x, y, True)) for x, y in zip(*sets, strict=True)]
        both = [len(x) + len(y) for x, y in zip(*sets, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(common, pa.int64()), pa.array(both, pa.int64())],
                                         ["a", "b", "common", "both"])


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id among the documents it reaches by links,
    itself included. Two documents are linked if their common shingles are at
    least ``percent`` percent of all their shingles together.

    Texts are compared without regard to ASCII case. A text with fewer than
    ``size`` words is one shingle. A NULL or wordless text has an empty set and
    is linked with nothing. Repeated rows return repeated rows. A document
    without an id gets the component of its copies, or NULL if it is alone.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "jaccard")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profile = work.save("profile", docs.mapInArrow(frugal(_profile(size)), "is_shingle boolean, id long, node long, n long, sketch binary"))
    members = profile.filter("not is_shingle")
    common = (profile.filter("is_shingle").groupBy("id").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "id").limit(FREQUENT_LIMIT).toPandas())
    ranked = common.sort_values(["n", "id"])["id"].to_numpy(np.int64).view(np.uint64)
    by_id = np.argsort(ranked)
    frequent = spark.sparkContext.broadcast((ranked[by_id], (by_id + 1).astype(np.int32)))

    entered = docs.select("text").mapInArrow(frugal(_windows(size, percent, frequent)), "pivot long, node long, n int, place int")
    region = Window.partitionBy("pivot")
    regions = work.save("regions", entered.withColumns({"low": F.min("node").over(region), "high": F.max("node").over(region)})
                        .filter("low <> high").drop("low", "high").dropDuplicates(["pivot", "node"]))

    nodes = work.save("nodes", members.filter("n > 0").groupBy("node").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")))

    def sets_of(wanted: DataFrame) -> DataFrame:
        """(node, shingles) of the wanted nodes."""
        places = work.save("places", join_small(nodes.select("node", "id"), wanted, ["node"], "left_semi"))
        return join_small(docs, places, ["id"], "inner").select("node", "text").mapInArrow(
            frugal(_packed_sets(size)), "node long, shingles binary").dropDuplicates(["node"])
    labels = _join_regions(regions, nodes, sets_of, percent, work)

    labelled = members.filter("n > 0").select("id", "node").join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    by_node = nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component")).join(
        smallest, "component").select("node", "component_id")
    return members.join(by_node, (members.node == by_node.node) & (members.n > 0), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def _compare(pairs: DataFrame, nodes: DataFrame, sets_of: Callable[[DataFrame], DataFrame], limit: float, work: Workspace) -> DataFrame:
    """(a, b, low, high): bounds of the distance of each pair, equal where it
    was counted."""
    pairs = work.save("pairs", pairs)
    sides = [nodes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}")) for side in "ab"]
    count = pairs.count()
    bounded = work.save("bounded", few_tasks(join_small(sides[0], pairs, ["a"], "inner").join(sides[1], "b").select(
        "a", "b", "n_a", "n_b", "sketch_a", "sketch_b"), count).mapInArrow(frugal(_bound_distance), "a long, b long, low double"))
    near = bounded.filter(F.col("low") <= limit)
    sets = work.save("sets", few_tasks(sets_of(near.select(F.col("a").alias("node")).union(near.select("b"))), count))
    exact = few_tasks(join_small(sets.toDF("a", "left"), near, ["a"], "inner").join(sets.toDF("b", "right"), "b").select(
        "a", "b", "left", "right"), count).mapInArrow(frugal(_count_common), "a long, b long, common long, both long")
    distance = 1 - F.col("common") / (F.col("both") - F.col("common"))
    return exact.select("a", "b", distance.alias("low"), distance.alias("high"), "common", "both").union(
        bounded.filter(F.col("low") > limit).select("a", "b", "low", F.lit(1.0), F.lit(0), F.lit(1)))


def _only_in(one: str, other: str) -> str:
    """SQL for the bits of a brief sketch that another one lacks."""
    return f"aggregate(zip_with({one}.brief, {other}.brief, (u, v) -> bit_count(u & ~v)), 0, (total, bits) -> total + bits)"


def _merge_components(labels: DataFrame, links: DataFrame, members: DataFrame, work: Workspace) -> DataFrame:
    """``labels`` (node, component) after the linked components are united.
    ``members`` has the present component of every linked node. Components are
    the nodes of the graph that is searched, so it shrinks with every step."""
    count = members.count()
    present = work.save("present", few_tasks(members.select("node", "component").distinct(), count))
    between = few_tasks(links.join(present.toDF("a", "from"), "a").join(present.toDF("b", "to"), "b").select(
        F.col("from").alias("a"), F.col("to").alias("b")).distinct(), count)
    united = connected_components(work.save("between", between), work)
    moved = labels.join(united.toDF("component", "united"), "component", "left").select("node", F.coalesce("united", "component").alias("component"))
    return work.save("components", few_tasks(moved.union(united.join(labels, "node", "left_anti")), count))


def _join_regions(regions: DataFrame, nodes: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int, work: Workspace) -> DataFrame:
    """Compare members of each region until all that can be linked is; returns
    (node, component) for every node with a link."""
    spark = regions.sparkSession
    limit = 1 - percent / 100 + 1e-9
    labels = spark.createDataFrame([], "node long, component long")
    regions = regions.withColumns({"low": F.lit(0.0), "high": F.lit(1.0)})
    pivots = 1
    while True:
        region = Window.partitionBy("pivot")
        open_regions = work.save("open", join_small(regions, labels, ["node"], "left").withColumn(
            "component", F.coalesce("component", "node")).withColumns({
                "least": F.min("component").over(region), "most": F.max("component").over(region),
                "turn": F.row_number().over(region.orderBy("node"))}).filter("least <> most").drop("least", "most"))
        largest, count = open_regions.agg(F.max("turn"), F.count("turn")).first()
        if largest is None:
            return labels
        entrants, near_enough = open_regions, "true"
        if pivots > 1:
            wanted = work.save("wanted", few_tasks(open_regions.select("node").distinct(), count))
            sketches = join_small(nodes.select("node", "sketch"), wanted, ["node"], "left_semi")
            briefs = work.save("briefs", few_tasks(sketches, count).mapInArrow(frugal(_shorten), "node long, brief array<long>"))
            entrants, near_enough = work.save("entrants", few_tasks(open_regions.join(briefs, "node"), count)), (
                f"{100 + percent} * least(x.n - {_only_in('x', 'p')}, p.n - {_only_in('p', 'x')}) >= {percent} * (x.n + p.n)")
        x, p = entrants.alias("x"), entrants.filter(F.col("turn") <= pivots).alias("p")
        met = x.join(p, F.expr("x.pivot = p.pivot and x.turn > p.turn and x.component <> p.component")).filter(
            F.expr(f"{100 + percent} * (1 + least(x.n - x.place, p.n - p.place)) >= {percent} * (x.n + p.n)"
                   f" and x.low - p.high <= {limit} and p.low - x.high <= {limit} and {near_enough}"))
        pairs = met.select(F.col("p.node").alias("a"), F.col("x.node").alias("b")).distinct()
        compared = work.save("compared", _compare(few_tasks(pairs, count), nodes, sets_of, limit, work))
        links = compared.filter(F.expr(f"{100 + percent} * common >= {percent} * both")).select("a", "b")
        if not links.isEmpty():
            labels = _merge_components(labels, links, open_regions, work)
        if largest <= pivots + 1:
            return labels
        regions = open_regions.drop("component")
        if pivots == 1:
            distance = compared.select(F.col("a").alias("centre"), F.col("b").alias("node"), "low", "high")
            regions = regions.drop("low", "high").withColumn("centre", F.min("node").over(region)).join(
                distance, ["centre", "node"], "left").fillna({"low": 0.0, "high": 1.0})
        regions = regions.filter(F.col("turn") > pivots).select("pivot", "node", "n", "place", "low", "high")
        pivots *= PIVOT_GROWTH


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with
    the smallest id. Of rows that repeat an id one stays. Rows without an id
    can't be told apart and all stay."""
    work = Workspace(docs.sparkSession, "distinct")
    groups = work.save("groups", jaccard_components(docs, id_col, text_col).select(id_col, "component_id"))
    copies = work.save("copies", groups.filter(F.col(id_col) != F.col("component_id")).select(id_col).distinct())
    repeated = work.save("repeated", groups.filter(F.col(id_col).isNotNull()).groupBy(id_col).count().filter("count > 1").select(id_col))
    kept = join_small(docs, copies, [id_col], "left_anti")
    if repeated.isEmpty():
        return kept
    return join_small(kept, repeated, [id_col], "left_anti").unionByName(
        join_small(kept, repeated, [id_col], "left_semi").dropDuplicates([id_col]))


def run(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return jaccard_components(read_table(spark, root, "documents"))
