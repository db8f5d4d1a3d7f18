"""Language identification by the nearest centroid.

A text becomes a normalized TF-IDF vector of hashed three-byte sequences. Each
language has several centroids, from spherical k-means over labelled examples,
because one language holds several styles. A text gets the language of the
centroid with the highest cosine. If even that centroid is farther away than
the texts it was fitted on, the text is rejected: it is in no known language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import frugal, text_chunks
from quarry.sources.tables import read_table

UNKNOWN = "und"
BUCKETS = 4096
CLUSTERS = 4

# Labelled examples that the classifier is fitted on, for each language.
EXAMPLES = 500

# A text is rejected if its cosine is below this part of what the examples of
# the centroid reach at least. Short texts are farther from any centroid, so
# the limit shrinks with the number of letters below FULL_LENGTH.
MARGIN = 0.5
FULL_LENGTH = 400

_RANGES = np.arange(256)
_LETTER = ((_RANGES | 32) >= 97) & ((_RANGES | 32) <= 122) | (_RANGES >= 128)
_FOLDED = np.where(_LETTER, np.where(_RANGES < 128, _RANGES | 32, _RANGES), 32).astype(np.uint32)


@dataclass
class LanguageModel:
    """Fitted centroids: ``centroids`` and ``idf`` by bucket, the language and
    the lowest example cosine of each centroid."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    lowest: np.ndarray


def sequence_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, counts by row and bucket, letters by row) for runs of texts.
    Letter case, digits and punctuation don't matter."""
    for first, data, offsets in text_chunks(texts, 1 << 18, 500):
        n = len(offsets) - 1
        code = _FOLDED[data]
        if len(code):
            capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)
            code[1:][capital] += 32
        letters = np.diff(np.concatenate(([0], np.cumsum(_LETTER[data])))[offsets])
        row = np.repeat(np.arange(n), np.diff(offsets))
        if len(code) < 3:
            yield first, np.zeros((n, BUCKETS), np.float32), letters
            continue
        blank = code == 32
        inside = (row[2:] == row[:-2]) & ~(blank[1:-1] & (blank[2:] | blank[:-2]))
        key = (code[:-2] << 16 | code[1:-1] << 8 | code[2:]) * np.uint32(0x9E3779B1) >> np.uint32(20)
        counts = np.bincount(row[2:][inside] * BUCKETS + key[inside], minlength=n * BUCKETS)
        yield first, counts.reshape(n, BUCKETS).astype(np.float32), letters


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def vectors_of(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * idf)


def fit(counts: np.ndarray, languages: list[str], clusters: int = CLUSTERS) -> LanguageModel:
    """Fit centroids on the sequence counts of labelled texts, a row for each. A
    language with few examples gets fewer centroids. Without examples the model
    has none and rejects every text."""
    idf = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 0.1).astype(np.float32)
    vectors, names = vectors_of(counts, idf), np.array(languages, object)
    centroids, labels, lowest = [], [], []
    random = np.random.default_rng(7)
    for language in sorted(set(languages)):
        own = vectors[names == language]
        own = own[np.linalg.norm(own, axis=1) > 0]
        if not len(own):
            continue
        centres = own[random.choice(len(own), min(clusters, -(-len(own) // 10)), replace=False)]
        for _ in range(20):
            nearest = (own @ centres.T).argmax(1)
            centres = _unit(np.stack([own[nearest == k].sum(0) if (nearest == k).any() else centres[k] for k in range(len(centres))]))
        cosine = own @ centres.T
        nearest = cosine.argmax(1)
        for k in np.unique(nearest):
            centroids.append(centres[k])
            labels.append(language)
            lowest.append(np.quantile(cosine[nearest == k, k], 0.01))
    return LanguageModel(idf, np.array(centroids, np.float32).reshape(-1, BUCKETS), np.array(labels, object), np.array(lowest))


def _example_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, counts, _ in sequence_counts(batch.column(2)):
            yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(first, len(counts)) for k in (0, 1)),
                                              pa.array([row.tobytes() for row in counts], pa.binary())], ["id", "lang", "counts"])


def examples(docs: DataFrame, learn: Column, id_col: str, text_col: str, lang_col: str, count: int = EXAMPLES) -> tuple[np.ndarray, list[str]]:
    """Sequence counts and languages of at most ``count`` labelled texts of each
    language, picked by a hash of the id among the rows where ``learn`` holds. Of
    rows that repeat an id, one counts. A common language is first thinned out in
    many groups, so no task reads all of it."""
    usable = docs.filter(learn & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    chosen = usable.select("id", "lang").distinct().withColumn("turn", F.xxhash64("id"))
    for groups in (["lang", F.pmod("turn", F.lit(64))], ["lang"]):
        chosen = chosen.withColumn("place", F.row_number().over(Window.partitionBy(*groups).orderBy("turn", "id"))).filter(F.col("place") <= count)
    rows = usable.join(F.broadcast(chosen.select("id", "lang")), ["id", "lang"], "left_semi").mapInArrow(
        frugal(_example_counts), "id long, lang string, counts binary").groupBy("id", "lang").agg(F.max("counts").alias("counts")).orderBy("lang", "id").collect()
    return np.frombuffer(b"".join(row.counts for row in rows), np.float32).reshape(-1, BUCKETS), [row.lang for row in rows]


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for batch in batches:
            texts = batch.column(1)
            found = np.full(len(batch), UNKNOWN, object)
            score, rejected = np.zeros(len(batch)), np.ones(len(batch), bool)
            for first, counts, letters in sequence_counts(texts):
                if not len(m.centroids):
                    break
                cosine = vectors_of(counts, m.idf) @ m.centroids.T
                best = cosine.argmax(1)
                top = np.clip(cosine[np.arange(len(best)), best], 0, 1)
                here = slice(first, first + len(best))
                known = letters > 0
                found[here] = np.where(known, m.languages[best], UNKNOWN)
                score[here] = np.where(known, top, 0)
                limit = MARGIN * m.lowest[best] * np.sqrt(np.minimum(letters / FULL_LENGTH, 1))
                rejected[here] = ~known | (top < limit)
            for row in np.flatnonzero(found != UNKNOWN).tolist() if _has_symbols(texts) else []:
                if not any(c.isalpha() for c in texts[row].as_py()):
                    found[row], score[row], rejected[row] = UNKNOWN, 0, True
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(score), pa.array(rejected)],
                                             ["id", "lang_pred", "score", "rejected"])
    return run


def _has_symbols(texts: pa.Array) -> bool:
    """Whether a text has characters beyond ASCII but no ASCII letter, so that
    only their Unicode category tells if it has a letter."""
    return bool(pc.any(pc.invert(pc.match_substring_regex(texts.fill_null("a"), "[A-Za-z]"))).as_py())


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``lang_pred``, ``score`` (cosine with the
    nearest centroid, 0 to 1) and ``rejected``. A text that is NULL or has no
    letter gets the language ``und`` and is rejected."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        frugal(_predict(sent)), "id long, lang_pred string, score double, rejected boolean").withColumnRenamed("id", id_col)


def keep_known(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose language is rejected."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair = pa.RecordBatch.from_arrays([batch.column(place)] * 2, ["id", "text"])
            for judged in _predict(sent)([pair]):
                yield batch.filter(pc.invert(judged.column("rejected")))
    return docs.mapInArrow(frugal(keep), docs.schema)


def held_out(id_col: str = "doc_id") -> Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def fit_documents(docs: DataFrame) -> LanguageModel:
    return fit(*examples(docs, ~held_out(), "doc_id", "text", "lang"))


def run(spark: SparkSession, root: str) -> DataFrame:
    """Languages of the ``documents`` table, learned from its labelled part."""
    docs = read_table(spark, root, "documents")
    return identify(docs, fit_documents(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
