"""Secret detection: known credential shapes, and strings too random to be text.

Known shapes are found by pattern. In addition, long unbroken strings that mix
digits and letters are scanned with a sliding window: the Shannon entropy of
the window is kept up to date from character counts as the window moves, and
is compared with a threshold for the string's character class (hexadecimal,
letters and digits, or Base64). Strings that an allow-list recognises, such as
UUIDs, are suppressed.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import frugal, text_chunks
from quarry.sources.tables import read_table

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")

# Window length, and bits per character above which a window counts as random.
WINDOW = 20
THRESHOLDS = {"hex": 3.1, "alphanumeric": 3.6, "base64": 3.8}

SEPARATORS = "+/_=-"

# Strings that look random and are not secret: UUIDs, dates and other plain
# numbers with separators, placeholders, and lower-case slugs with a number.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(r"[0-9+/_=-]+"),
    re.compile(r".*(example|placeholder|xxxx).*", re.I),
    re.compile(r"([a-z]+[-_/])*[a-z]+[-_/]?[0-9]*"),
)

_CODE = re.compile(r"[0-9a-fA-F]+"), re.compile(r"[0-9A-Za-z]+")


def _byte_set(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_DIGITS = "0123456789"
_HEX_BYTES = _byte_set(_DIGITS + "abcdef")
_CANDIDATE_BYTES = _byte_set(_DIGITS + "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-")
_DIGIT_BYTES = _byte_set(_DIGITS)


def character_class(text: str) -> str:
    if _CODE[0].fullmatch(text):
        return "hex"
    return "alphanumeric" if _CODE[1].fullmatch(text) else "base64"


def window_entropies(text: str, width: int = WINDOW) -> Iterator[tuple[int, float]]:
    """(start, bits per character) of each window. Moving the window changes
    two counts, so a string costs time in proportion to its length."""
    counts = Counter(text[:width])
    total = sum(n * math.log2(n) for n in counts.values())
    size = min(width, len(text))
    yield 0, math.log2(size) - total / size
    for start in range(1, len(text) - width + 1):
        for character, change in ((text[start - 1], -1), (text[start + width - 1], 1)):
            n = counts[character]
            total += (n + change) * math.log2(n + change or 1) - n * math.log2(n or 1)
            counts[character] = n + change
        yield start, math.log2(width) - total / width


def random_strings(text: str) -> Iterator[tuple[int, int]]:
    """Spans of candidate strings with a window of high entropy."""
    for found in CANDIDATE.finditer(text):
        value = found[0]
        if value.isalpha() or not any(c.isdigit() for c in value) or any(a.fullmatch(value) for a in ALLOWED):
            continue
        threshold = THRESHOLDS[character_class(value)]
        high = [start for start, bits in window_entropies(value) if bits >= threshold]
        if high:
            yield found.start() + high[0], found.start() + min(high[-1] + WINDOW, len(value))


def without_known(text: str, known: list[tuple[int, int]]) -> str:
    """``text`` with spaces in place of the ``known`` secrets (sorted spans) and
    of a separator on each side, which joins a secret to other strings."""
    parts, done = [], 0
    for start, end in known:
        start -= start > 0 and text[start - 1] in SEPARATORS
        end += end < len(text) and text[end] in SEPARATORS
        if end > done:
            start = max(start, done)
            parts += [text[done:start], " " * (end - start)]
            done = end
    return "".join([*parts, text[done:]])


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret, in order; ``kind`` indexes KINDS."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted((start, end) for start, _, end in spans)
    return sorted(spans + [(start, 3, end) for start, end in random_strings(without_known(text, known))])


def _runs_by_document(flags: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of at least ``least`` marked bytes: their documents, starts and
    ends. A run over a document's end counts for the document it starts in."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    starts, ends = starts[long], ends[long]
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends


def suspects(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which documents can hold a secret, judged on raw bytes; the patterns
    need to run on these only. A run that crosses into the next document marks
    both, so nothing is missed."""
    marked = np.zeros(len(offsets) - 1, bool)
    for table, least in ((_HEX_BYTES, 32), (_CANDIDATE_BYTES, WINDOW)):
        docs, starts, ends = _runs_by_document(table[data], offsets, least)
        if table is _CANDIDATE_BYTES and len(starts):
            digits = np.concatenate(([0], np.cumsum(_DIGIT_BYTES[data])))
            mixed = digits[ends] > digits[starts]
            docs, ends = docs[mixed], ends[mixed]
        for first, last in zip(docs.tolist(), (np.searchsorted(offsets, ends, "left") - 1).tolist(), strict=True):
            marked[first:last + 1] = True
    raw = data.tobytes()
    for word, where in [(b"AKIA", raw), *((k, raw.lower()) for k in KEYWORDS)] if len(raw) else []:
        at = where.find(word)
        while at >= 0:
            doc = int(np.searchsorted(offsets, at, "right")) - 1
            marked[doc] = True
            at = where.find(word, int(offsets[doc + 1]))
    return marked


def _each_text(texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, int]], str]]:
    """(row, spans, text) of the rows that hold a secret."""
    for first, data, offsets in text_chunks(texts, 1 << 18):
        for row in np.flatnonzero(suspects(data, offsets)).tolist():
            text = data[offsets[row]:offsets[row + 1]].tobytes().decode("utf-8", "replace")
            spans = find_secrets(text)
            if spans:
                yield first + row, spans, text


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nothing = hashlib.sha256(b"").hexdigest()
    for batch in batches:
        counts = np.zeros((3, len(batch)), np.int64)
        digests, found = [nothing] * len(batch), [""] * len(batch)
        for row, spans, _ in _each_text(batch.column(1)):
            known = [s for s in spans if s[1] < 3]
            for _, kind, _ in known:
                counts[kind, row] += 1
            digests[row], found[row] = hashlib.sha256(_joined(known).encode()).hexdigest(), _joined(spans)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *map(pa.array, counts), pa.array(digests), pa.array(found)],
            ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the number of secrets of each known kind
    (``n_assign``, ``n_access``, ``n_hex``), ``base_sha256`` (digest of their
    spans) and ``spans``, every secret as ``kind:start:end`` in code points.
    A NULL or empty text has none."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        frugal(_scan), "id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    ).withColumnRenamed("id", id_col)


def _masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], "[secret]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``[secret]``; all other
    columns and rows stay as they are."""
    place = docs.columns.index(text_col)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changed = {row: _masked(text, spans) for row, spans, text in _each_text(batch.column(place))}
            if changed:
                texts = batch.column(place).to_pylist()
                for row, text in changed.items():
                    texts[row] = text
                columns = batch.columns
                columns[place] = pa.array(texts, batch.column(place).type)
                batch = pa.RecordBatch.from_arrays(columns, schema=batch.schema)
            yield batch
    return docs.mapInArrow(frugal(mask), docs.schema)


def run(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in the ``documents`` table."""
    return scan_secrets(read_table(spark, root, "documents"))
