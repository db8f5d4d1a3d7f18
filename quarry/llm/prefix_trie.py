"""The prefix tree of a set of conversations.

Conversations that begin with the same turns share the nodes of those turns. A
prefix is known by a 128-bit digest. Distinct prefixes are dealt to shards so
that a node and all that follows it meet in one shard. There every digest gets
a slot of a minimal perfect hash table, counts stand in flat arrays by slot,
and sums flow from the deepest nodes to their parents' slots.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import mix
from quarry.llm.workspace import Workspace, join_small

# Nodes per shard, and turns below a node (counted per conversation) from which
# on it belongs to the top of the tree, whose branches are sharded one by one.
SHARD_NODES = 100_000
LARGE_BRANCH = 1_000_000

# Conversation ids are joined to text in ranges of 2 ** ID_BITS ids.
ID_BITS = 14

SUMMED = """x long, y long, parent_x long, parent_y long, conv_id long, depth long, parent_conv_id long, n_convs long,
            n_children long, n_leaves long, saved_tokens long"""


class SlotTable:
    """Minimal perfect hash table of distinct 128-bit keys, an array (n, 2).

    Every level hashes the keys that are left to twice as many places; keys
    that are alone at theirs take the next slots, the others go on. A slot
    keeps its key, so a lookup of any other key is noticed.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = np.empty_like(keys)
        self.slots = np.empty(len(keys), np.int64)
        self._levels: list[np.ndarray] = []
        left, taken = np.arange(len(keys)), 0
        while len(left):
            if len(self._levels) == 100:
                raise ValueError("keys are not distinct")
            place = self._places(keys[left], len(self._levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            table = np.where(alone, np.cumsum(alone) - 1 + taken, -1)
            settled = alone[place]
            self.slots[left[settled]] = table[place[settled]]
            self._levels.append(table)
            taken += int(alone.sum())
            left = left[~settled]
        self.keys[self.slots] = keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys[:, 0] + mix(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that are not in the table."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, table in enumerate(self._levels):
            slot = table[self._places(keys[left], level, len(table))]
            found[left[slot >= 0]] = slot[slot >= 0]
            left = left[slot < 0]
        known = found >= 0
        known[known] = (self.keys[found[known]] == keys[known]).all(axis=1)
        return np.where(known, found, -1)


def _sum_branches(nodes: pa.Table) -> pa.Table:
    """Totals of each node over its subtree, and its parent's conversation if
    the parent is among ``nodes``. Totals that nodes bring along are included."""
    column = {name: nodes[name].to_numpy() for name in nodes.column_names if name != "shard"}
    table = SlotTable(np.stack([column["x"], column["y"]], axis=1).view(np.uint64))
    above = np.stack([column["parent_x"], column["parent_y"]], axis=1).view(np.uint64)
    slot, size = table.slots, len(nodes)
    depth, parent, conv, children, leaves, saved = (np.zeros(size, np.int64) for _ in range(6))
    depth[slot], conv[slot] = column["depth"], column["conv_id"]
    parent[slot] = np.where(column["depth"] > 0, table.find(above), -1)
    children[slot], leaves[slot] = column["n_children"], column["n_leaves"]
    saved[slot] = column["saved_tokens"] + (column["n_convs"] - 1) * column["chars"]
    inside = parent >= 0
    children += np.bincount(parent[inside], minlength=size)
    leaves[children == 0] = 1
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[inside[level]]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    above_conv = pa.array(conv[parent][slot], mask=~inside[slot])
    return pa.table({"x": nodes["x"], "y": nodes["y"], "parent_x": nodes["parent_x"], "parent_y": nodes["parent_y"],
                     "conv_id": nodes["conv_id"], "depth": nodes["depth"], "parent_conv_id": above_conv,
                     "n_convs": nodes["n_convs"], "n_children": children[slot], "n_leaves": leaves[slot],
                     "saved_tokens": saved[slot]})


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids from rows sorted by node and range of ids."""
    node, digest = None, None
    for batch in batches:
        done = []
        for x, y, ids in zip(*(batch.column(name).to_pylist() for name in ("x", "y", "ids")), strict=True):
            if node == (x, y):
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (x, y), hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], ["x", "y", "ends_sha256"])


def digest_ends(ends: DataFrame) -> DataFrame:
    """(x, y, ends_sha256) from the conversations (x, y, conv_id) that end at
    each node. Ids are joined to text in short ranges first; what one task reads
    for a node where very many end is a stream of such texts."""
    near = F.shiftright("conv_id", ID_BITS).alias("range")
    texts = ends.groupBy("x", "y", near).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    return texts.repartition("x", "y").sortWithinPartitions("x", "y", "range").mapInArrow(
        _digest_ids, "x long, y long, ends_sha256 string")


def prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation: its digest (x, y), that of the prefix
    one turn shorter, the code points of its last text, the number of turns from
    that one on, and the digest of the conversation's first turn."""
    spoken = [F.coalesce(name, F.lit("")) for name in ("role", "text")]
    keyed = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(F.lit(1), *spoken).alias("a"), F.xxhash64(F.lit(2), *spoken).alias("b"),
        F.char_length(spoken[1]).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = keyed.select("*", F.row_number().over(order).cast("long").alias("depth")).select(
        "*", F.xxhash64("depth", "a", "b").alias("step_x"), F.xxhash64("b", "depth", "a").alias("step_y"))
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.select(
        "conv_id", "depth", "chars", "step_x", "step_y", F.bit_xor("step_x").over(so_far).alias("x"), F.bit_xor("step_y").over(so_far).alias("y"),
        (F.count("*").over(whole) - F.col("depth") + 1).alias("turns_left"), F.first("step_x").over(whole).alias("branch")
    ).select("conv_id", "depth", "chars", "x", "y", F.col("x").bitwiseXOR(F.col("step_x")).alias("parent_x"),
             F.col("y").bitwiseXOR(F.col("step_y")).alias("parent_y"), "turns_left", "branch")


def _distinct_nodes(paths: DataFrame) -> DataFrame:
    return paths.groupBy("x", "y").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_x").alias("parent_x"),
        F.first("parent_y").alias("parent_y"), F.count("*").alias("n_convs"), F.first("chars").alias("chars"),
        F.sum("turns_left").alias("turns_below"), F.first("branch").alias("branch"))


def _split_branches(paths: DataFrame, large: DataFrame) -> DataFrame:
    """Name each prefix's branch after the first node on its conversation's path
    that is not ``large``; large nodes themselves have none."""
    path = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = join_small(paths, large.select("x", "y", F.lit(True).alias("is_large")), ["x", "y"], "left")
    small_x = F.when(F.col("is_large").isNull(), F.col("x"))
    return marked.withColumn("branch", F.when(F.col("is_large").isNull(), F.first(small_x, ignorenulls=True).over(path))).drop("is_large")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, large_branch: int = LARGE_BRANCH,
                shard_nodes: int = SHARD_NODES) -> DataFrame:
    """One row per node of the prefix tree of ``turns`` (conv_id, turn, role, text).

    A node is a distinct sequence of the first ``depth`` turns; the root has
    depth 0. Members are the conversations that begin with it. Columns:
    ``conv_id``, the smallest member, and ``parent_conv_id``, that of the parent
    (root: NULL); ``n_convs``, the members; ``n_children``; ``n_leaves`` below or
    at the node; ``saved_tokens``, the code points that need not be read again if
    the subtree's shared turns are read once; and ``ends_sha256``, the digest of
    the sorted, comma-joined ids of members without further turns.

    ``conversations`` (conv_id) may name conversations without turns. Turns are
    ordered by number, NULL first; equal numbers by a digest of role and text, so
    a turn that stands twice counts twice. NULL roles and texts are empty. Turns
    without conv_id are left out. Without any conversation the result is empty.
    """
    work = Workspace(turns.sparkSession, "trie")
    paths = work.save("paths", prefixes(turns))
    nodes = work.save("nodes", _distinct_nodes(paths))
    large = nodes.filter(F.col("turns_below") > large_branch)
    size, n_large = nodes.agg(F.count("*"), F.count_if(F.col("turns_below") > large_branch)).first()
    if n_large:
        large = work.save("large", large)
        nodes = work.save("split_nodes", _distinct_nodes(_split_branches(paths, large)))
    ids = paths.filter("depth = 1").select("conv_id")
    silent = None
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long")).filter("conv_id is not null").distinct().join(ids, "conv_id", "left_anti")
        ids = ids.union(silent)

    branches = nodes.filter("branch is not null") if n_large else nodes
    nothing = [F.lit(0).cast("long").alias(name) for name in ("n_children", "n_leaves", "saved_tokens")]
    shard = F.pmod(F.xxhash64("branch"), F.lit(size // shard_nodes + 1))
    summed = work.save("summed", branches.select("*", *nothing, shard.alias("shard")).groupBy("shard").applyInArrow(_sum_branches, SUMMED))

    top = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        *(F.lit(0).cast("long").alias(name) for name in ("x", "y", "depth", "parent_x", "parent_y", "chars")), "conv_id", "n_convs")
    if n_large:
        top = top.unionByName(large.select(*top.columns))
    carried = summed.filter("parent_conv_id is null").select(
        F.col("parent_x").alias("x"), F.col("parent_y").alias("y"), F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens")
    known = [name for name in top.columns if name not in ("x", "y")]
    crown = work.save("crown", top.unionByName(carried, allowMissingColumns=True).groupBy("x", "y").agg(
        *(F.max(name).alias(name) for name in known),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("n_children", "n_leaves", "saved_tokens"))
    ).groupBy(F.lit(0).alias("shard")).applyInArrow(_sum_branches, SUMMED))

    parents = crown.select(F.col("x").alias("parent_x"), F.col("y").alias("parent_y"), F.col("conv_id").alias("top_conv_id"))
    below = join_small(summed, parents, ["parent_x", "parent_y"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id"))
    ends = paths.filter("turns_left = 1").select("x", "y", "conv_id")
    if silent is not None:
        ends = ends.union(silent.select(F.lit(0).cast("long"), F.lit(0).cast("long"), "conv_id"))
    none_end = F.lit(hashlib.sha256(b"").hexdigest())
    return crown.unionByName(below.select(*crown.columns)).join(digest_ends(ends), ["x", "y"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", none_end).alias("ends_sha256"))
