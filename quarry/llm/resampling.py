"""Importance resampling of a corpus towards a target distribution.

Single words and pairs of words are hashed into buckets. A bucket's gain is the
logarithm of how much more frequent it is in the target texts than in the
corpus, and a document's weight is the mean gain of its features. Adding Gumbel
noise to the weights and keeping the highest sums draws documents without
replacement, each with a chance that follows its weight.

The cutoff between drawn and other documents is found without sorting the
corpus: a quantile sketch brackets it, exact counts outside of the bracket
confirm or widen it, and only what is left inside is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.plain_words import each_text, word_blocks
from quarry.llm.workspace import Workspace
from quarry.plans.keyvalue import with_global_position
from quarry.sources.tables import read_table

BUCKETS = 10_000

# Documents with fewer words are never drawn.
LEAST_WORDS = 20

# A bracket with at most this many rows is sorted.
SORTED_ROWS = 100_000

# Half the width of the first bracket, as a share of the rows.
MARGIN = 0.002


def feature_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of a text's words and pairs of consecutive words, repeats
    included. The hash of a pair goes on from the hash of its first word."""
    last: list[int] = []
    for words in word_blocks(text):
        codes = list(map(crc32, words))
        seconds = words[1 - len(last):] if words else []
        pairs = map(crc32, map(b" ".__add__, seconds), chain(last, codes))
        yield np.fromiter(chain(codes, pairs), np.int64, len(codes) + len(seconds)) % BUCKETS
        last = codes[-1:] or last


def _count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in each_text(batch.column(0)):
            for buckets in feature_buckets(text):
                counts += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def count_features(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    parts = texts.select(text_col).mapInArrow(_count_task, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, target over corpus."""
    all_corpus, all_target = float(corpus.sum()), float(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * (all_corpus + BUCKETS) / ((s + 1.0) * (all_target + BUCKETS))))
        for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_features, weight) of every document."""
    def weigh_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, weights = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for row, text in enumerate(each_text(batch.column(1))):
                for buckets in feature_buckets(text):
                    sizes[row] += len(buckets)
                    weights[row] += gains[buckets].sum()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(weights // np.maximum(sizes, 1))], ["id", "n_features", "weight"])
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        weigh_task, "id long, n_features long, weight long")


def gumbel_noise(id_col: str, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on the id and seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def find_place(rows: DataFrame, keys: list[str], place: int) -> tuple[int, ...]:
    """Values of integer ``keys`` in the row that is ``place``-th (from 1) in
    ascending order of ``keys``; ``rows`` must have that many."""
    found, size, margin = [], rows.count(), MARGIN
    while len(found) < len(keys):
        if size <= SORTED_ROWS:
            rest = keys[len(found):]
            return *found, *rows.select(rest).orderBy(*rest).offset(place - 1).first()
        key = F.col(keys[len(found)])
        share = place / size
        low, high = rows.agg(F.percentile_approx(
            key, [max(share - margin, 0.0), min(share + margin, 1.0)], int(4 / MARGIN))).first()[0]
        under_low, to_low, under_high, to_high = rows.agg(
            F.count_if(key < low), F.count_if(key <= low), F.count_if(key < high), F.count_if(key <= high)).first()
        if not under_low < place <= to_high:
            margin *= 4
        elif to_low < place <= under_high:
            rows, place, size, margin = rows.filter((key > low) & (key < high)), place - to_low, under_high - to_low, MARGIN
        else:
            value, before, upto = (low, under_low, to_low) if place <= to_low else (high, under_high, to_high)
            found.append(value)
            rows, place, size, margin = rows.filter(key == value), place - before, upto - before, MARGIN
    return tuple(found)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least LEAST_WORDS words so that
    they resemble the ``target`` texts.

    Returns a row per document: its id, ``n_features``, ``weight``, ``score``
    (weight and noise) and ``rank``, which counts drawn documents from the
    highest score and is NULL for the others. Ties go to the smaller id; an id
    that occurs in several rows is judged row by row, and a NULL id comes
    first. NULL and empty texts have no features, weight 0 and are never drawn.
    Ids must be integers. An empty corpus gives an empty result; without target
    texts every feature counts as equally frequent there.
    """
    gains = bucket_gains(count_features(docs, text_col), count_features(target, text_col))
    work = Workspace(docs.sparkSession, "resampling")
    scored = work.save("scored", weigh(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + gumbel_noise("id", seed)))
    long_enough = F.col("n_features") >= 2 * LEAST_WORDS - 1
    wanted = scored.filter(long_enough).count() * percent // 100
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    keyed = scored.select("*", (-F.col("score")).alias("descending"), F.coalesce("id", F.lit(-2**63)).alias("tie"))
    descending, tie = find_place(keyed.filter(long_enough), ["descending", "tie"], wanted)
    first = long_enough & ((F.col("descending") < descending) | ((F.col("descending") == descending) & (F.col("tie") <= tie)))
    ranked = with_global_position(keyed.filter(first), ["descending", "tie"], position_col="rank")
    drawn = ranked.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
    return drawn.union(keyed.filter(~first).select(*columns, F.lit(None).cast("long")))


def run(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of ``documents``, drawn to resemble ``benchmark``."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
