"""Toxicity scores from a learned lexicon, tolerant of misspellings.

The lexicon holds the words that are much more frequent in toxic than in other
labelled texts. Its trie is intersected with the Levenshtein automaton for one
edit, which gives one table of transitions: every word of a text walks through
it and ends in a lexicon term, in a misspelling of one, or nowhere. Terms in a
context window with quotation marks or reporting words count less. A logistic
regression turns the sums into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import text_chunks
from quarry.sources.tables import read_table

# The lexicon and the regression are fitted on at most this many labelled texts.
EXAMPLES = 20_000

# A term stands in at least 3 toxic examples and in this part of all of them, so
# the lexicon's size depends on the length of texts, not on their number.
MIN_SUPPORT = 0.01

# Terms shorter than this must match exactly: one edit turns them into other words.
FUZZY_LETTERS = 5

# Characters before and after a term that are searched for signs of quotation.
CONTEXT = 60
QUOTED_WEIGHT = 0.3
QUOTATION = re.compile(r'["“”«»„]|\b(said|says|called|quoted?|quoting|wrote|term|word|dit|sagte|dijo)\b', re.I)

_WORD = re.compile(r"[^\W_]+")


@dataclass
class Automaton:
    """``table[state, symbol]`` is the next state, 0 the dead one, 1 the start.
    ``term`` and ``edits`` say what a word that ends in a state matches."""

    symbols: np.ndarray
    table: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    longest: int


@dataclass
class ToxicityModel:
    automaton: Automaton
    weights: np.ndarray
    coefficients: np.ndarray = field(default_factory=lambda: np.zeros(5))


def build_automaton(terms: list[str]) -> Automaton:
    """Intersect the trie of ``terms`` with the automaton for one edit."""
    children: list[dict[str, int]] = [{}]
    ends: dict[int, int] = {}
    for number, term in enumerate(terms):
        node = 0
        for letter in term:
            if letter not in children[node]:
                children[node][letter] = len(children)
                children.append({})
            node = children[node][letter]
        ends[node] = number
    alphabet = sorted({letter for term in terms for letter in term})
    symbols = np.zeros(65536, np.int32)
    code = {letter: k for k, letter in enumerate(alphabet, 2)}
    for point in range(65536):
        letter = chr(point)
        if letter.isalnum():
            symbols[point] = code.get(letter.lower(), 1)

    def close(exact: int, edited: frozenset[int]) -> tuple[int, frozenset[int]]:
        return exact, edited | frozenset(children[exact].values()) if exact >= 0 else edited

    start = close(0, frozenset())
    numbers = {(-1, frozenset()): 0, start: 1}
    order, rows = [(-1, frozenset()), start], []
    at = 0
    while at < len(order):
        exact, edited = order[at]
        row = []
        for letter in [None, None, *alphabet]:
            after = {children[n][letter] for n in edited if letter in children[n]}
            following = -1
            if exact >= 0:
                following = children[exact].get(letter, -1)
                after |= {exact, *children[exact].values()}
            state = close(following, frozenset(after))
            if state not in numbers:
                numbers[state] = len(order)
                order.append(state)
            row.append(numbers[state])
        rows.append(row)
        at += 1
    term, edits = np.full(len(order), -1, np.int32), np.zeros(len(order), np.int8)
    for k, (exact, edited) in enumerate(order):
        near = [ends[n] for n in edited if n in ends and len(terms[ends[n]]) >= FUZZY_LETTERS]
        if exact in ends:
            term[k] = ends[exact]
        elif near:
            term[k], edits[k] = min(near), 1
    return Automaton(symbols, np.array(rows, np.int32), term, edits, max(map(len, terms), default=0))


def find_terms(automaton: Automaton, text: str, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, states, starts of all words) of the words that match. No
    word goes over one of the ``cuts``, where documents meet."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = np.concatenate((automaton.symbols[np.minimum(points, 65535)], [0]))
    solid = np.concatenate(([False], symbols > 0))
    begins, stops = solid[1:] & ~solid[:-1], solid[:-1] & ~solid[1:]
    if cuts is not None:
        begins[cuts], stops[cuts] = solid[1:][cuts], solid[:-1][cuts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    length = ends - starts
    walking = np.flatnonzero(length <= automaton.longest + 1)
    state = np.ones(len(starts), np.int32)
    for step in range(automaton.longest + 1):
        walking = walking[length[walking] > step]
        state[walking] = automaton.table[state[walking], symbols[starts[walking] + step]]
        walking = walking[state[walking] > 0]
    state[length > automaton.longest + 1] = 0
    hit = np.flatnonzero(automaton.term[state] >= 0)
    return starts[hit], ends[hit], state[hit], starts


def features(model: ToxicityModel, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, feature rows): a constant, weight of exact terms, weight of
    misspelled ones, exact weight by text length, and number of terms."""
    automaton = model.automaton
    for first, data, offsets in text_chunks(texts, 1 << 18):
        text = data.tobytes().decode("utf-8", "replace")
        points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
        starts, ends, states, words = find_terms(automaton, text, points)
        rows = len(offsets) - 1
        out = np.zeros((rows, 5))
        out[:, 0] = 1
        doc = np.searchsorted(points, starts, "right") - 1
        count = np.diff(np.searchsorted(words, points))
        seen: set[tuple[int, int]] = set()
        for row, start, end, state in zip(doc.tolist(), starts.tolist(), ends.tolist(), states.tolist(), strict=True):
            term, edits = int(automaton.term[state]), int(automaton.edits[state])
            near = text[max(int(points[row]), start - CONTEXT):start] + " " + text[end:min(int(points[row + 1]), end + CONTEXT)]
            weight = model.weights[term] * (QUOTED_WEIGHT if QUOTATION.search(near) else 1)
            out[row, 1 + edits] += weight
            if not edits and (row, term) not in seen:
                seen.add((row, term))
                out[row, 4] += 1
        out[:, 3] = out[:, 1] / np.sqrt(np.maximum(count, 1))
        out[:, 1:3] = np.log1p(out[:, 1:3])
        yield first, out


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (word, toxic, clean): texts of a task that hold the word."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            counts[label].update(set(_WORD.findall(text.lower())))
    words = [w for w in counts[1]]
    yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[1][w] for w in words], pa.int64()),
                                      pa.array([counts[0][w] for w in words], pa.int64())], ["word", "toxic", "clean"])
    words = [w for w in counts[0] if w not in counts[1]]
    yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([0] * len(words), pa.int64()),
                                      pa.array([counts[0][w] for w in words], pa.int64())], ["word", "toxic", "clean"])


def fit(examples: DataFrame) -> ToxicityModel:
    """Fit the lexicon and the regression on ``examples`` (text, toxic 0 or 1).
    Without examples no text is toxic."""
    totals = {int(r["toxic"]): r["count"] for r in examples.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    doubt = 1.64 * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    words = examples.select("text", F.col("toxic").cast("int")).mapInArrow(_count_words, "word string, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    lexicon = words.filter(F.col("toxic") >= max(3, MIN_SUPPORT * toxic)).withColumns({"weight": ratio, "sure": ratio - doubt}).filter("sure > 0.7").orderBy(
        F.desc("sure"), "word").toPandas()
    model = ToxicityModel(build_automaton(lexicon["word"].tolist()), lexicon["weight"].to_numpy(float))
    sent = examples.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found in features(sent.value, batch.column(0)):
                yield pa.RecordBatch.from_arrays([*map(pa.array, found.T.copy()), batch.column(1).slice(first, len(found))],
                                                 ["f0", "f1", "f2", "f3", "f4", "toxic"])
    table = examples.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        rows, "f0 double, f1 double, f2 double, f3 double, f4 double, toxic int").toPandas()
    if table.empty:
        return replace(model, coefficients=np.array([-30.0, 0, 0, 0, 0]))
    model.coefficients = _logistic(table.iloc[:, :5].to_numpy(), table["toxic"].to_numpy(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method, with a small ridge penalty."""
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (y - p) - penalty * beta
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(beta)), slope)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return beta


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``score`` (0 to 1, higher is more likely toxic)
    and ``predicted`` (1 from 0.5 on). A NULL text is scored as an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(len(batch))
            for first, found in features(sent.value, batch.column(1)):
                out[first:first + len(found)] = 1 / (1 + np.exp(-np.clip(found @ sent.value.coefficients, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out)], ["id", "score"])
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        score, "id long, score double").select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def held_out(id_col: str = "doc_id") -> Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def fit_documents(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents that may be learned from."""
    chosen = labels.filter(~held_out() & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
    examples = docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    return fit(examples)


def run(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from ``labels``."""
    docs = read_table(spark, root, "documents")
    model = fit_documents(docs, read_table(spark, root, "labels"))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
