"""Nearest neighbours among hashed vectors, by matrix products.

Rows are dealt into blocks by a hash of their ids. Every two blocks meet in one
task, which compares the rows that share a bucket a tile at a time and keeps the
closest ones of each row. So no pair of rows is ever a row of a table itself.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A block has about BLOCK_ROWS rows at most. Smaller inputs are cut in up to
# SPREAD blocks of SPREAD_ROWS rows or more, to occupy all tasks.
BLOCK_ROWS = 50_000
SPREAD, SPREAD_ROWS = 8, 5_000

# Distances in one tile. Its columns are looked through in groups.
TILE = 1 << 21
GROUP = 32


def _matrix(values: pa.ChunkedArray) -> np.ndarray:
    return values.combine_chunks().flatten().to_numpy().reshape(len(values), -1)


def _first_copies(ids: np.ndarray, x: np.ndarray, most: int) -> np.ndarray:
    """Places of the rows, with only the ``most`` smallest ids of equal vectors."""
    order = np.argsort(ids, kind="stable")
    rows = np.ascontiguousarray(x[order]).view(np.dtype((np.void, x.shape[1] * x.itemsize)))[:, 0]
    _, group = np.unique(rows, return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    starts = np.searchsorted(group[by_group], group[by_group])
    return order[by_group[np.arange(len(ids)) - starts < most]]


def _exact_distance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    total = np.zeros(len(x))
    for a, b in zip(x.T, y.T, strict=True):
        total += (a - b) ** 2
    return np.sqrt(total)


def _closest(rows: tuple, others: tuple, k: int, radius: float) -> list[np.ndarray]:
    """(row id, other id, distance) of the ``k`` closest others of each row that
    share a bucket with it, and of some more distant ones."""
    (ids, x, buckets), (other_ids, y, other_buckets) = rows, others
    kept = _first_copies(other_ids, y, k + 1)
    other_ids, y, other_buckets = other_ids[kept], y[kept], other_buckets[kept]
    # A row may meet itself, and other rows of its id.
    wanted = k + np.unique(other_ids, return_counts=True)[1].max()
    squares, other_squares = (x * x).sum(1), (y * y).sum(1)
    found = [(ids[:0], other_ids[:0], squares[:0])]
    kinds, kind = np.unique(buckets, axis=0, return_inverse=True)
    by_kind = np.split(np.argsort(kind.ravel(), kind="stable"), np.cumsum(np.bincount(kind.ravel()))[:-1])
    for shared, members in zip(kinds, by_kind, strict=True):
        near = np.flatnonzero((other_buckets == shared).any(1) & np.isfinite(other_squares))
        if not len(near):
            continue
        groups = max(-(-len(near) // GROUP), wanted)
        halves = np.full(groups * GROUP, np.inf)
        halves[:len(near)] = other_squares[near] / 2
        columns = np.zeros((x.shape[1], len(halves)))
        columns[:, :len(near)] = y[near].T
        step = max(TILE // len(halves), 1)
        for part in (members[at:at + step] for at in range(0, len(members), step)):
            # The larger, the closer. Products round differently from differences.
            score = x[part] @ columns
            score -= halves
            score = score.reshape(len(part), groups, GROUP)
            best = score.max(2)
            least = np.partition(best, groups - wanted, axis=1)[:, groups - wanted] - 1e-12 * (squares[part] + other_squares[near].max())
            i, group = np.nonzero(best >= least[:, None])
            pair, place = np.nonzero(score[i, group] >= least[i, None])
            i, j = i[pair], group[pair] * GROUP + place
            i, j = i[j < len(near)], near[j[j < len(near)]]
            distance = _exact_distance(x[part[i]], y[j])
            fits = (distance < radius) & (ids[part[i]] != other_ids[j])
            found.append((ids[part[i]][fits], other_ids[j][fits], distance[fits]))
    return [np.concatenate(column) for column in zip(*found, strict=True)]


def closest_in_buckets(vectors: DataFrame, k: int, radius: float) -> DataFrame:
    """For rows (vec_id, x, buckets), with one bucket for each hash table:
    (vec_id, neighbor_id, distance) of the ``k`` closest rows within ``radius``
    that share a bucket, and some more distant ones."""
    n = vectors.count()
    blocks = max(math.ceil(n / BLOCK_ROWS), min(SPREAD, n // SPREAD_ROWS), 1)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    dealt = vectors.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    cells = dealt.select(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "vec_id", "x", "buckets")

    def search(cell: pa.Table) -> pa.Table:
        ids, x, buckets = cell["vec_id"].to_numpy(), _matrix(cell["x"]), _matrix(cell["buckets"])
        low = cell["block"].to_numpy() == cell["low"][0].as_py()
        sides = [(ids[side], x[side], buckets[side]) for side in (low, ~low)]
        if cell["low"][0] == cell["high"][0]:
            pairs = [_closest(sides[0], sides[0], k, radius)]
        else:
            pairs = [_closest(*sides, k, radius), _closest(*sides[::-1], k, radius)] if low.any() and not low.all() else []
        columns = [np.concatenate(column) for column in zip(*pairs, strict=True)] or [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table(columns, names=["vec_id", "neighbor_id", "distance"])
    return cells.groupBy("low", "high").applyInArrow(search, "vec_id long, neighbor_id long, distance double")
