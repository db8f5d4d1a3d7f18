"""Quality rules: fixed limits on text statistics, then robust outliers.

Texts that pass the fixed rules are compared with their peers, the texts of the
same language and source. For each such group the minimum covariance
determinant (MCD) estimate gives a centre and a covariance that outliers cannot
distort: concentration steps repeat the estimate on the three quarters of the
texts nearest to it. Texts far from the centre in Mahalanobis distance are
rejected. Small groups say little about themselves, so the estimate of a group
is shrunk towards that of its language, and a language's towards that of all
texts. Every step is an aggregation by group over a narrow table of statistics,
so a group of any size is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import find_words, mix, range_hashes, text_chunks, window_hashes
from quarry.llm.workspace import Workspace
from quarry.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

# A group is given at least this share of each statistic's standard deviation
# over all texts, so that uniform groups don't reject small differences; and at
# least the value below, for texts that are all alike. Repeated words are at most
# sqrt(0.5) after the fixed rules, so a third of their deviation (0.118 at most)
# still lets them reject a text alone.
FLOOR_SHARE = 1 / 3
FLOORS = {"word_length": 0.5, "symbol_share": 0.05, "line_repeats": 0.15, "word_repeats": 0.1}
KEPT_SHARE = 0.75
STEPS = 3

# Peers from the whole to the single group. The estimate of the wider peers
# counts as much as this many texts of the group: enough that a text alone in
# its language and source cannot pass as their norm.
LEVELS = ([], ["lang"], ["lang", "source"])
PRIOR_TEXTS = 120

# Median and 0.99999 quantile of the chi-square distribution with 4 degrees of freedom.
CHI_MEDIAN, CHI_LIMIT = 3.357, 28.47

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def text_statistics(texts: pa.Array) -> np.ndarray:
    """``_COUNTS`` by row. Words and lines are compared exactly."""
    out = np.zeros((len(texts), len(_COUNTS)), np.int64)
    for first, data, offsets in text_chunks(texts, 1 << 18):
        words = find_words(data, offsets)
        sums = lambda marks, cuts: np.diff(np.concatenate(([0], np.cumsum(marks)))[cuts])
        here = out[first:first + len(offsets) - 1]
        here[:, 0] = np.diff(words.first)
        characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        here[:, 1] = sums(characters[words.ends] - characters[words.starts], words.first)
        here[:, 2] = sums(_SYMBOL[data], offsets)

        ends = np.union1d(np.flatnonzero(data == 10), offsets[1:])
        starts = np.concatenate(([0], ends[:-1]))
        starts = starts + ((starts < len(data)) & (data[np.minimum(starts, len(data) - 1)] == 10) if len(data) else 0)
        starts = np.minimum(starts, ends)
        solid = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
        starts, ends = starts[solid], ends[solid]
        doc = np.searchsorted(offsets, starts, "right") - 1
        lines = range_hashes(data, starts, ends) + mix(doc.astype(np.uint64))
        order = np.argsort(lines)
        again = order[1:][lines[order[1:]] == lines[order[:-1]]]
        here[:, 3] = np.bincount(doc[again], minlength=len(here))

        windows = window_hashes(words.hashes, 3)
        if len(windows):
            at = np.arange(len(windows))
            doc = np.searchsorted(words.first, at, "right") - 1
            whole = at + 3 <= words.first[doc + 1]
            at, doc = at[whole], doc[whole]
            at = at[_repeated(windows[at] + mix(doc.astype(np.uint64)))]
            covered = np.zeros(len(words.hashes), bool)
            for step in range(3):
                covered[at + step] = True
            here[:, 4] = sums(covered, words.first)
    return out


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, text_statistics(batch.column(3)).T.copy())],
                                         ["id", "lang", "source", *_COUNTS])


def _shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pool each group's texts with PRIOR_TEXTS texts like those of the wider
    peers, and invert the covariance after raising its variances to the floor."""
    count = len(FLOORS)
    for batch in batches:
        means, covs, inverses, floors = [], [], [], []
        for row in batch.select(["size", "mean", "cov", "p_mean", "p_cov", "p_floor"]).to_pylist():
            mean, cov = np.zeros(count), np.zeros((count, count))
            if row["size"]:
                mean, cov = np.array(row["mean"]), np.array(row["cov"]).reshape(count, count)
            if row["p_mean"] is not None:
                own = row["size"] / (row["size"] + PRIOR_TEXTS)
                gap = mean - row["p_mean"]
                mean = own * mean + (1 - own) * np.array(row["p_mean"])
                cov = own * cov + (1 - own) * np.array(row["p_cov"]).reshape(count, count) + own * (1 - own) * np.outer(gap, gap)
            floor = row["p_floor"] or np.maximum(list(FLOORS.values()), FLOOR_SHARE * np.sqrt(np.maximum(np.diag(cov), 0))).tolist()
            floors.append(floor)
            means.append(mean.tolist())
            covs.append(cov.ravel().tolist())
            inverses.append(np.linalg.inv(cov + np.diag(np.square(floor))).ravel().tolist())
        yield pa.RecordBatch.from_arrays(
            [batch.column("g_lang"), batch.column("g_source"), *(pa.array(v, pa.list_(pa.float64())) for v in (means, covs, inverses, floors)), batch.column("p_scale")],
            ["g_lang", "g_source", "mean", "cov", "inverse", "floor", "p_scale"])


def _same(keys: list[str], left: str, right: str) -> Column:
    return reduce(Column.__and__, (F.col(left + key).eqNullSafe(F.col(right + key)) for key in keys), F.lit(True))


def _by_group(rows: DataFrame, keys: list[str], prefix: str, *values: Column) -> DataFrame:
    """``values`` and size of each group, under prefixed names of both keys."""
    names = [F.col(key).alias(prefix + key) for key in keys]
    missing = {prefix + key: F.lit(None).cast("string") for key in LEVELS[-1] if key not in keys}
    return rows.groupBy(*names).agg(F.count(F.lit(1)).alias("size"), *values).withColumns(missing)


def _estimate(rows: DataFrame, keys: list[str], wider: DataFrame | None, wider_keys: list[str]) -> DataFrame:
    """Centre, covariance and its inverse for each group of ``rows``."""
    names = list(FLOORS)
    moments = _by_group(rows, keys, "g_", F.array(*map(F.avg, names)).alias("mean"),
                        F.array(*(F.covar_pop(min(a, b), max(a, b)) for a in names for b in names)).alias("cov"))
    if wider is None:
        none = F.lit(None).cast("array<double>")
        moments = moments.withColumns({"p_mean": none, "p_cov": none, "p_floor": none, "p_scale": F.lit(None).cast("double")})
    else:
        moments = moments.join(F.broadcast(wider.select(
            F.col("g_lang").alias("p_lang"), F.col("g_source").alias("p_source"), F.col("mean").alias("p_mean"), F.col("cov").alias("p_cov"),
            F.col("floor").alias("p_floor"), F.col("scale").alias("p_scale"))), _same(wider_keys, "g_", "p_"))
    return moments.mapInArrow(
        _shrink, "g_lang string, g_source string, mean array<double>, cov array<double>, inverse array<double>, floor array<double>, p_scale double")


def _distance() -> Column:
    count = len(FLOORS)
    gap = [F.col(name) - F.col("mean")[k] for k, name in enumerate(FLOORS)]
    total = F.lit(0.0)
    for a in range(count):
        for b in range(count):
            total = total + gap[a] * gap[b] * F.col("inverse")[a * count + b]
    return total


def _measured_from(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with their squared distance from the centre of their group."""
    return rows.join(groups, _same(keys, "", "g_"), "left").withColumn("distance", _distance()).drop(
        "g_lang", "g_source", "mean", "cov", "inverse", "floor", "p_scale")


def _fit_peers(usable: DataFrame, work: Workspace) -> DataFrame:
    """Estimate of each language and source, with the ``scale`` of its distances."""
    wider, wider_keys = None, []
    for keys in LEVELS:
        near = usable
        for _ in range(STEPS):
            groups = work.save("groups", _estimate(near, keys, wider, wider_keys))
            ranked = _measured_from(usable, groups, keys)
            limits = work.save("limits", _by_group(
                ranked, keys, "l_", F.percentile_approx("distance", F.lit(KEPT_SHARE), 1000).alias("limit"),
                F.percentile_approx("distance", F.lit(0.5), 1000).alias("middle")))
            near = ranked.join(limits, _same(keys, "", "l_")).filter("distance <= limit")
        own = F.greatest(F.col("middle") / CHI_MEDIAN, F.lit(1.0))
        scale = F.coalesce((F.col("size") * own + PRIOR_TEXTS * F.col("p_scale")) / (F.col("size") + PRIOR_TEXTS), own)
        wider = work.save(f"peers{len(keys)}", groups.join(limits, _same(keys, "g_", "l_")).select(
            "g_lang", "g_source", "mean", "cov", "inverse", "floor", scale.alias("scale")))
        wider_keys = keys
    return wider


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One row per document: id, text statistics, ``base_failed`` (the fixed
    rules), ``kept`` and ``distance``.

    A NULL, empty or wordless text has no words and fails. NULL languages and
    sources form groups of their own.
    """
    work = Workspace(docs.sparkSession, "quality")
    counted = docs.select(F.col(id_col).cast("long").alias("id"), F.col(lang_col).cast("string").alias("lang"),
                          F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text")).mapInArrow(
        _measure, "id long, lang string, source string, " + ", ".join(f"{c} long" for c in _COUNTS))
    words, characters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    table = work.save("statistics", counted.withColumns({
        "base_failed": F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"),
        "word_length": F.col("word_chars") / words, "symbol_share": F.sqrt(F.col("n_symbols") / characters),
        "line_repeats": F.sqrt(F.col("n_dup_lines") / F.sqrt(words)), "word_repeats": F.sqrt(F.col("n_repeat_words") / words)}))
    usable = table.filter("not base_failed")
    peers = _fit_peers(usable, work)
    judged = table.join(peers, _same(LEVELS[-1], "", "g_"), "left").withColumn("distance", _distance() / F.col("scale"))
    outlier = F.coalesce(F.col("distance") > CHI_LIMIT, F.lit(False))
    return judged.select(F.col("id").alias(id_col), *_COUNTS, "base_failed", (~F.col("base_failed") & ~outlier).alias("kept"), "distance")


def run(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts on the ``documents`` table."""
    return judge_quality(read_table(spark, root, "documents"))
